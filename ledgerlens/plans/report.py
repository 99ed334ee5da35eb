"""The evaluation report: metrics, interval-width statistics and chart tables.

Predictions are reshaped once into the long per-flow table, persisted, and
every report table is one grouped aggregate or projection over it.  Each
artifact is written by one Spark job partitioned by flow (and segment for
the chart tables), which gives one stored table per flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.sources.storage import read_table, write_table
from ledgerlens.sources.tables import read_predictions

METRIC_COLUMNS = {"segment": "string", "n_scored": "bigint", "rmse": "double", "r2": "double",
                  "mae": "double", "bound_coverage": "double"}
REPORT_COLUMNS = ["flow", "segment", "n_scored", "rmse", "r2", "mae", "bound_coverage",
                  "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]
FLOWS = ("inflow", "outflow")


def write_metrics(metrics: DataFrame, report_dir: str) -> dict[str, str]:
    """One CSV metrics table per flow: ``{flow}_eval_metrics``; replaced on rerun."""
    paths = {}
    for flow in FLOWS:
        path = f"{report_dir}/{flow}_eval_metrics"
        write_table(metrics.where(F.col("flow") == flow).drop("flow").coalesce(1), path,
                    fmt="csv")
        paths[flow] = path
    return paths


def read_metrics(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The per-flow metrics tables, reread with declared types and their flow."""
    out = None
    for flow, path in paths.items():
        df = read_table(spark, path, METRIC_COLUMNS, fmt="csv", table=f"{flow} metrics")
        df = df.select(F.lit(flow).alias("flow"), *METRIC_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def evaluation_report(predictions: DataFrame, report_dir: str) -> DataFrame:
    """Writes the report tables and returns one summary row per (flow, segment).

    Written under ``report_dir``: ``{flow}_eval_metrics`` (CSV per flow),
    ``bound_size_stats`` (partitioned by flow), and ``predicted_vs_actual``
    and ``residuals`` (partitioned by flow and segment).  A (flow, segment)
    with input rows but no scored row gets null metrics and ``n_scored`` 0.
    """
    long = ev.segment_predictions(predictions).persist()
    try:
        metrics = ev.segment_metrics(long).persist()
        box = ev.bound_size_box_stats(long, with_outliers=False).persist()
        write_metrics(metrics, report_dir)
        write_table(box, f"{report_dir}/bound_size_stats", partition_by=("flow",))
        write_table(ev.predicted_vs_actual(long), f"{report_dir}/predicted_vs_actual",
                    partition_by=("flow", "segment"))
        write_table(ev.residuals(long), f"{report_dir}/residuals",
                    partition_by=("flow", "segment"))
        groups = long.select("flow", "segment").distinct()
        summary = (groups.join(metrics, ["flow", "segment"], "left")
                   .join(box.select("flow", "segment", "q1", "median", "q3", "whisker_lo",
                                    "whisker_hi", "n_outliers"), ["flow", "segment"], "left")
                   .withColumn("n_scored", F.coalesce("n_scored", F.lit(0).cast("bigint")))
                   .select(*REPORT_COLUMNS))
        write_table(summary.coalesce(1), f"{report_dir}/summary")
        metrics.unpersist()
        box.unpersist()
    finally:
        long.unpersist()
    return predictions.sparkSession.read.parquet(f"{report_dir}/summary")


def evaluate_saved_predictions(spark: SparkSession, path: str, report_dir: str,
                               fmt: str | None = None) -> DataFrame:
    """Rereads saved predictions by column name and reproduces the segment metrics.

    A missing required column fails, naming it; extra columns are ignored.
    The metrics are written as one table per flow and returned as reread.
    """
    predictions = read_predictions(spark, path, fmt)
    metrics = ev.segment_metrics(ev.segment_predictions(predictions))
    return read_metrics(spark, write_metrics(metrics, report_dir))
