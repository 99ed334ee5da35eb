"""Distributions of monthly flows over any period, from small summaries of single months.

A month's summary holds its number of values, their exact sum, minimum and maximum,
and values at evenly spaced ranks.  Each of these stands for an equal part of the
month, so the summaries of several months merge by putting their values side by
side.  The rank of a merged quantile is off by one such part at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.flows import cents_to_double
from ledgerlens.sources.storage import write_table

PARTS = 200  # of a month: ranks are exact to half a percent
ACCURACY = 10_000  # of the ranks at which a month is cut
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def month_summaries(monthly: DataFrame) -> DataFrame:
    """One row for each flow and month of ``user_id, month_year, in_cents, out_cents`` rows."""
    zero = F.lit(0).cast("decimal(28,0)")
    long = monthly.select("month_year", F.inline(F.array(*[
        F.struct(F.lit(flow).alias("flow"), F.coalesce(F.col(cents), zero).alias("cents"))
        for flow, cents in (("inflow", "in_cents"), ("outflow", "out_cents"))])))
    return long.groupBy("flow", "month_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"), F.max("cents").alias("max_cents"),
        F.percentile_approx(cents_to_double("cents"), [i / PARTS for i in range(1, PARTS + 1)], ACCURACY).alias("values"))


def store_summaries(monthly: DataFrame, store: str) -> str:
    """Writes the months in ``monthly`` to ``store``; summaries of other months stay as they are."""
    return write_table(month_summaries(monthly), store, partition_by=("month_year",), dynamic=True)


def describe_periods(spark: SparkSession, store: str, months: list[dt.date]) -> DataFrame:
    """One row for each flow and run of ``months`` with at least one value, from stored summaries alone."""
    stored = spark.read.parquet(store)
    periods = spark.createDataFrame([(a, b) for i, a in enumerate(months) for b in months[i:]],
                                    "first_month date, last_month date")
    keys = ["flow", "first_month", "last_month"]
    held = stored.join(F.broadcast(periods), F.col("month_year").between(F.col("first_month"), F.col("last_month")))
    whole = held.groupBy(*keys).agg(
        F.sum("n").alias("n"), (cents_to_double(F.sum("sum_cents")) / F.sum("n")).alias("mean"),
        cents_to_double(F.min("min_cents")).alias("min"), cents_to_double(F.max("max_cents")).alias("max"))
    # At most PARTS values for each month of a period.
    values = (held.select(*keys, "n", F.explode("values").alias("value"))
              .groupBy(*keys, "value").agg(F.sum("n").alias("weight")))  # in parts of a value
    up_to = F.sum("weight").over(Window.partitionBy(*keys).orderBy("value"))
    quantiles = (values.withColumn("up_to", up_to).join(whole.select(*keys, "n"), keys).groupBy(*keys)
                 .agg(*[F.min(F.when(F.col("up_to") >= F.lit(p * PARTS) * F.col("n"), F.col("value"))).alias(name)
                        for name, p in QUANTILES.items()]))
    return whole.join(quantiles, keys).select(*keys, "n", "mean", "min", *QUANTILES, "max")
