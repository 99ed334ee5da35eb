"""Month-by-month jobs: history refresh, backtests and serving upserts.

All three need, for every customer and month, that month's activity and
totals plus the history of earlier months.  Instead of rescanning the feed
once per month, one grouped aggregate computes every customer-month and an
expanding window (all earlier active months, never later ones) adds the
serving history.  Each month's step then works on that month's rows only.

State is kept in append-only versioned tables (:mod:`ledgerlens.sources.versions`):
re-running a month replaces its earlier result, and a restarted job resumes
after the last committed month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.operators.features import activity_features
from ledgerlens.functions.flows import cents_to_double, month_label_dash
from ledgerlens.operators.flows import flow_totals_from_cents, monthly_flow_cents
from ledgerlens.operators.scoring import PREDICTION_ESTIMATES, Scorer, estimate_columns
from ledgerlens.sources import versions
from ledgerlens.sources.storage import write_table
from ledgerlens.sources.vocab import Vocabulary


def _zero():
    return F.lit(0).cast("bigint")


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    return out


def scored_months(tx: DataFrame, vocab: Vocabulary, scorer: Scorer) -> DataFrame:
    """Every customer-month scored as a batch month: features of that month,
    history from all earlier active months, the stored scorer and the
    month's actual totals.  One aggregate and one window for all months."""
    monthly = activity_features(tx, vocab, monthly=True, with_flows=True)
    earlier = (Window.partitionBy("user_id").orderBy("month_year")
               .rowsBetween(Window.unboundedPreceding, -1))
    n_prev = F.count(F.lit(1)).over(earlier)
    frame = monthly.withColumns({
        "prev_monthly_in_flow_avg": F.try_divide(
            cents_to_double(F.sum(F.coalesce("in_cents", _zero())).over(earlier)), n_prev),
        "prev_monthly_out_flow_avg": F.try_divide(
            cents_to_double(F.sum(F.coalesce("out_cents", _zero())).over(earlier)), n_prev),
    }).withColumn("is_new_customer", F.col("prev_monthly_in_flow_avg").isNull())
    frame = flow_totals_from_cents(frame)
    est = estimate_columns(scorer, vocab, frame.columns)
    return frame.select("month_year", "user_id", "is_new_customer",
                        *[est[n].alias(n) for n in PREDICTION_ESTIMATES],
                        "in_flow_sum", "out_flow_sum")


# ------------------------------------------------------------- backtest


def backtest_monthly_scoring(tx: DataFrame, vocab: Vocabulary, scorer: Scorer,
                             months: list[dt.date], out_dir: str,
                             months_per_commit: int = 12) -> DataFrame:
    """Scores each month as a batch and reports segment metrics per month.

    Months not yet committed are scored together, ``months_per_commit`` at a
    time: one write of their predictions partitioned by month, one grouped
    metrics job, and one commit row per month written in a single append.
    A restart skips the months already committed.
    """
    spark = tx.sparkSession
    log = versions.read_log(spark, out_dir)
    done = {e["month"] for e in log}
    todo = [m for m in months if m.isoformat() not in done]
    if todo:
        scored = scored_months(tx, vocab, scorer)
        for i in range(0, len(todo), months_per_commit):
            chunk = todo[i:i + months_per_commit]
            rows = scored.where(F.col("month_year").isin([F.lit(m) for m in chunk]))
            pred_root = versions.new_version_path(out_dir, "predictions")
            rows.write.partitionBy("month_year").parquet(pred_root)
            metrics = ev.segment_metrics(
                ev.segment_predictions(spark.read.parquet(pred_root), keep=("month_year",)),
                extra_keys=("month_year",))
            metric_root = versions.new_version_path(out_dir, "metrics")
            metrics.coalesce(1).write.partitionBy("month_year").parquet(metric_root)
            versions.commit_many(spark, out_dir, [
                {"month": m.isoformat(), "predictions": pred_root, "metrics": metric_root}
                for m in chunk], log)
    return read_backtest(spark, out_dir, months)


def read_backtest(spark: SparkSession, out_dir: str, months: list[dt.date]) -> DataFrame:
    """Committed metrics of ``months``: each month from its latest commit."""
    log = versions.read_log(spark, out_dir)
    by_root: dict[str, list[dt.date]] = {}
    for m in months:
        e = versions.latest(log, month=m.isoformat())
        if e:
            by_root.setdefault(e["metrics"], []).append(m)
    frames = [spark.read.parquet(root).where(F.col("month_year").isin([F.lit(m) for m in ms]))
              for root, ms in by_root.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("month_year", "flow", "segment", "n_scored", "rmse", "r2", "mae",
                      "bound_coverage")


METRICS = ("rmse", "r2", "mae", "bound_coverage")


def accuracy_trend(metrics: DataFrame) -> DataFrame:
    """Backtest metrics with their change from the calendar month before.

    A change is null where that month has no row, or either value is null.
    """
    order = Window.partitionBy("flow", "segment").orderBy("month_year")
    adjacent = F.lag("month_year").over(order) == F.add_months("month_year", -1)
    changes = [F.when(adjacent, F.col(m) - F.lag(m).over(order)).alias(f"{m}_change") for m in METRICS]
    return metrics.select("flow", "segment", "month_year", month_label_dash(F.col("month_year")).alias("month_label"),
                          "n_scored", *METRICS, *changes)


def backtest_accuracy_trend(tx: DataFrame, vocab: Vocabulary, scorer: Scorer, months: list[dt.date],
                            out_dir: str) -> DataFrame:
    """Runs the backtest and writes its trend beside the report tables, ``out_dir/report/accuracy_trend``."""
    trend = accuracy_trend(backtest_monthly_scoring(tx, vocab, scorer, months, f"{out_dir}/backtest"))
    path = write_table(trend.coalesce(1), f"{out_dir}/report/accuracy_trend")
    return tx.sparkSession.read.parquet(path)


# ------------------------------------------------------ history refresh


def refresh_history_lookup(tx: DataFrame, vocab: Vocabulary, months: list[dt.date],
                           store: str) -> DataFrame:
    """Merges months one at a time into the stored lookup and returns it.

    The store keeps per-customer decimal sums and month counts, so a merge
    only touches the merged month's rows and the current lookup: the new
    lookup is the old one plus the month's contribution, minus the month's
    earlier contribution when it is merged again.  The result equals the
    mean monthly flows over all merged months, in any merge order.
    """
    spark = tx.sparkSession
    monthly = monthly_flow_cents(tx, vocab).persist()
    log = versions.read_log(spark, store)
    done = {e["month"] for e in log}
    for m in months:
        if m.isoformat() in done:
            continue
        merge_month(spark, monthly.where(F.col("month_year") == F.lit(m)), m, store, log)
    monthly.unpersist()
    return read_lookup(spark, store)


def merge_month(spark: SparkSession, month_totals: DataFrame, month: dt.date,
                store: str, log: list[dict] | None = None) -> dict:
    """Merges one month's (user_id, in_cents, out_cents) totals into the lookup.

    The new lookup version also records this month's contribution per
    customer (``month_in``, ``month_out``, ``month_n``), so merging the month
    again subtracts exactly what this merge added.  One write and one commit
    row per month.  ``log`` is the store's committed log as last read; it is
    extended in place.
    """
    log = versions.read_log(spark, store) if log is None else log
    zero = _zero()
    contrib = month_totals.select(
        "user_id", F.coalesce("in_cents", zero).alias("in_sum"),
        F.coalesce("out_cents", zero).alias("out_sum"), F.lit(1).cast("bigint").alias("n_months"))
    parts = [contrib.select("*", F.col("in_sum").alias("month_in"),
                            F.col("out_sum").alias("month_out"),
                            F.col("n_months").alias("month_n"))]
    no_month = [zero.alias("month_in"), zero.alias("month_out"), zero.alias("month_n")]
    if log:
        current = spark.read.parquet(log[-1]["lookup"])
        parts.append(current.select("user_id", "in_sum", "out_sum", "n_months", *no_month))
    previous = versions.latest(log, month=month.isoformat())
    if previous:
        old = spark.read.parquet(previous["lookup"]).where(F.col("month_n") > 0)
        parts.append(old.select("user_id", (-F.col("month_in")).alias("in_sum"),
                                (-F.col("month_out")).alias("out_sum"),
                                (-F.col("month_n")).alias("n_months"), *no_month))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    lookup = (merged.groupBy("user_id")
              .agg(*[F.sum(c).alias(c) for c in ("in_sum", "out_sum", "n_months", "month_in",
                                                  "month_out", "month_n")])
              .where(F.col("n_months") > 0))
    lookup_path = versions.write_version(lookup, store, "lookup")
    return versions.commit(spark, store, {"month": month.isoformat(), "lookup": lookup_path},
                           log)


def read_lookup(spark: SparkSession, store: str) -> DataFrame:
    """The current lookup: mean monthly flows and month count per customer."""
    log = versions.read_log(spark, store)
    if not log:
        return spark.createDataFrame(
            [], "user_id bigint, prev_monthly_in_flow_avg double, "
                "prev_monthly_out_flow_avg double, n_months bigint")
    df = spark.read.parquet(log[-1]["lookup"])
    return df.select("user_id",
                     (cents_to_double("in_sum") / F.col("n_months"))
                     .alias("prev_monthly_in_flow_avg"),
                     (cents_to_double("out_sum") / F.col("n_months"))
                     .alias("prev_monthly_out_flow_avg"),
                     "n_months")


# ------------------------------------------------------ serving upserts


SERVING_TABLE_COLUMNS = ["user_id", "scored_month", "is_new_customer", *PREDICTION_ESTIMATES]


def upsert_serving_predictions(tx: DataFrame, vocab: Vocabulary, scorer: Scorer,
                               months: list[dt.date], store: str) -> DataFrame:
    """Upserts each month's predictions into a per-customer serving table.

    A customer keeps the row of their latest scored month; customers not
    scored in a later month keep their earlier row.  Re-running a month
    gives the same table, and a restart resumes at the next month.
    """
    spark = tx.sparkSession
    log = versions.read_log(spark, store)
    done = {e["month"] for e in log}
    todo = [m for m in months if m.isoformat() not in done]
    if todo:
        scored = scored_months(tx, vocab, scorer).where(
            F.col("month_year").isin([F.lit(m) for m in todo])).persist()
        for m in todo:
            rows = (scored.where(F.col("month_year") == F.lit(m))
                    .withColumnRenamed("month_year", "scored_month")
                    .select(*SERVING_TABLE_COLUMNS))
            upsert_month(spark, rows, m, store, log)
        scored.unpersist()
    return read_serving_table(spark, store)


def upsert_month(spark: SparkSession, rows: DataFrame, month: dt.date, store: str,
                 log: list[dict] | None = None) -> dict:
    """Upserts one month's rows; ``log`` is the store's log as last read, extended in place."""
    log = versions.read_log(spark, store) if log is None else log
    merged = rows.withColumn("_new", F.lit(True))
    if log:
        merged = merged.unionByName(spark.read.parquet(log[-1]["table"]).withColumn("_new", F.lit(False)))
    # When a month is scored again, its new rows replace the old ones.
    latest_row = F.max_by(F.struct(*SERVING_TABLE_COLUMNS[1:]), F.struct("scored_month", "_new"))
    table = (merged.groupBy("user_id").agg(latest_row.alias("_r"))
             .select("user_id", *[F.col("_r")[c].alias(c) for c in SERVING_TABLE_COLUMNS[1:]]))
    path = versions.write_version(table, store, "table")
    return versions.commit(spark, store, {"month": month.isoformat(), "table": path}, log)


def read_serving_table(spark: SparkSession, store: str) -> DataFrame:
    log = versions.read_log(spark, store)
    return spark.read.parquet(log[-1]["table"])
