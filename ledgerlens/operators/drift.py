"""How far the distribution of each feature has moved between two sets of rows.

The measure is the largest distance between the two cumulative distributions.
Values are counted first, then dealt out by ranges, so that each task adds up its
own range and only the ranges' totals are put together per feature.  No feature has
to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

SAME = 1e-9  # relative distance up to which values count as equal
EDGE_SHIFT = 1e-6  # puts range ends beside values, so that equal ones stay together


def named_values(rows: DataFrame, values: dict[str, Column], side: str) -> DataFrame:
    """(feature, value, side) with one row for each non-null value."""
    pairs = [F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value"))
             for name, value in values.items()]
    return rows.select(F.inline(F.array(*pairs)), F.lit(side).alias("side")).where("value is not null")


def feature_drift(baseline: DataFrame, batch: DataFrame, values: dict[str, Column],
                  ranges: int | None = None) -> DataFrame:
    """One row for each feature: counts and means of both sides, and ``drift``.

    ``values`` gives each feature's value, by columns that both sides have.
    ``drift`` is the largest difference, over all numbers x, between the shares of
    values up to x: 0 for equal distributions, 1 for separate ones, null when a side
    has no value.  ``ranges`` is the number of parts of each feature, by default the
    session's number of shuffle partitions.
    """
    spark = baseline.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = named_values(baseline, values, "baseline").union(named_values(batch, values, "batch"))
    # Written once: range ends, steps and means all start from these counts.
    folder = run_folder(spark, "value-counts")
    both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "baseline").alias("baseline"), F.count_if(F.col("side") == "batch").alias("batch")
    ).write.parquet(folder)
    counted = spark.read.parquet(folder)
    ends = counted.groupBy("feature").agg(F.percentile_approx(
        "value", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges).alias("_ends"))
    # One row for each feature, a few hundred at most.
    part = F.size(F.filter("_ends", lambda e: e - F.abs(e) * EDGE_SHIFT < F.col("value")))
    dealt = counted.join(F.broadcast(ends), "feature").withColumn("part", part).drop("_ends")

    order = Window.partitionBy("feature", "part").orderBy("value")
    following = F.lead("value").over(order)
    steps = dealt.select(
        "feature", "part", "baseline", "batch", F.col("value"),
        *[F.sum(side).over(order).alias(f"{side}_up_to") for side in ("baseline", "batch")],
        (following - F.col("value") <= SAME * F.greatest(F.abs(following), F.abs("value"))).alias("_same"))
    inside = steps.where("_same is null or not _same").select("feature", "part", "baseline_up_to", "batch_up_to")

    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    totals = (dealt.groupBy("feature", "part").agg(*[F.sum(side).alias(side) for side in ("baseline", "batch")])
              .select("feature", "part",
                      *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("baseline", "batch")],
                      *[F.sum(side).over(whole).alias(f"{side}_all") for side in ("baseline", "batch")]))
    shares = [F.try_divide(F.col(f"{side}_up_to") + F.col(f"{side}_before"), F.col(f"{side}_all")) for side in ("baseline", "batch")]
    largest = inside.join(totals, ["feature", "part"]).groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("drift"))

    means = counted.groupBy("feature").agg(
        *[F.sum(side).alias(f"n_{side}") for side in ("baseline", "batch")],
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"mean_{side}") for side in ("baseline", "batch")])
    names = spark.createDataFrame([(name,) for name in values], "feature string")
    none = F.lit(0).cast("bigint")
    return (names.join(means, "feature", "left").join(largest, "feature", "left")
            .select("feature", F.coalesce("n_baseline", none).alias("n_baseline"), F.coalesce("n_batch", none).alias("n_batch"),
                    "mean_baseline", "mean_batch", "drift"))
