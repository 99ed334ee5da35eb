"""Accuracy of flow estimates per flow and customer segment.

Predictions are reshaped once into a long table with one row per customer
and flow, labelled with the segment ('new' or 'returning').  Every metric is
then a grouped aggregate over at most four (flow, segment) groups, run
partially before the shuffle.  Rows with a null target or point estimate
are skipped and counted as ``n_scored`` only when scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.stats import APPROX_ACCURACY, exact_quantiles, quantile_columns

FLOW_PREFIXES = (("inflow", "in_flow_sum"), ("outflow", "out_flow_sum"))

# Long per-flow rows of the saved predictions.
SEGMENT_PREDICTIONS_SQL = """
SELECT user_id, 'inflow' AS flow, CASE WHEN is_new_customer THEN 'new' ELSE 'returning' END AS segment,
       in_flow_sum AS target, in_flow_sum_pred AS pred, in_flow_sum_pred_lo AS pred_lo,
       in_flow_sum_pred_hi AS pred_hi
FROM saved_predictions
UNION ALL
SELECT user_id, 'outflow', CASE WHEN is_new_customer THEN 'new' ELSE 'returning' END,
       out_flow_sum, out_flow_sum_pred, out_flow_sum_pred_lo, out_flow_sum_pred_hi
FROM saved_predictions
"""

# Accuracy metrics per flow and segment over the scored rows.
SEGMENT_METRICS_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """)
SELECT flow, segment, COUNT(*)::BIGINT AS n_scored,
  sqrt(AVG((pred - target) * (pred - target))) AS rmse,
  CASE WHEN COUNT(*) < 2 THEN NULL
       WHEN var_pop(target) = 0 THEN CASE WHEN SUM((target - pred) * (target - pred)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - SUM((target - pred) * (target - pred)) / (var_pop(target) * COUNT(*)) END AS r2,
  AVG(abs(pred - target)) AS mae,
  AVG(CASE WHEN pred_lo <= target AND target <= pred_hi THEN 1.0 ELSE 0.0 END) AS bound_coverage
FROM s WHERE target IS NOT NULL AND pred IS NOT NULL
GROUP BY flow, segment
"""

RMSE_SQL = "SELECT flow, segment, rmse FROM (" + SEGMENT_METRICS_SQL + ")"
R_SQUARED_SQL = "SELECT flow, segment, r2 FROM (" + SEGMENT_METRICS_SQL + ")"
MAE_SQL = "SELECT flow, segment, mae FROM (" + SEGMENT_METRICS_SQL + ")"
BOUND_COVERAGE_SQL = "SELECT flow, segment, bound_coverage FROM (" + SEGMENT_METRICS_SQL + ")"

# Interval width per customer and flow.
BOUND_SIZE_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """)
SELECT user_id, flow, segment, pred_hi - pred_lo AS bound_size FROM s
"""

# Interval widths stacked under their segment, duplicates kept.
UNION_SEGMENTS_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """)
SELECT flow, segment, pred_hi - pred_lo AS bound_size FROM s
"""

# Actual against predicted per customer and flow.
PREDICTED_VS_ACTUAL_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """)
SELECT user_id, flow, segment, target AS actual, pred AS predicted FROM s
WHERE target IS NOT NULL AND pred IS NOT NULL
"""

# Residual, predicted minus actual, per customer and flow.
RESIDUALS_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """)
SELECT user_id, flow, segment, target AS actual, pred - target AS residual FROM s
WHERE target IS NOT NULL AND pred IS NOT NULL
"""

# Box-plot statistics of interval widths per flow and segment.
BOUND_SIZE_BOX_STATS_SQL = "WITH s AS (" + SEGMENT_PREDICTIONS_SQL + """),
b AS (SELECT flow, segment, pred_hi - pred_lo AS w FROM s WHERE pred_hi IS NOT NULL AND pred_lo IS NOT NULL),
q AS (
  SELECT flow, segment, COUNT(*)::BIGINT AS n, quantile_cont(w, 0.25) AS q1,
         quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q3
  FROM b GROUP BY flow, segment
), wk AS (
  SELECT q.flow, q.segment, q.n, q.q1, q.median, q.q3,
         LEAST(q.q1, MIN(b.w) FILTER (WHERE b.w >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo,
         GREATEST(q.q3, MAX(b.w) FILTER (WHERE b.w <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi
  FROM q JOIN b USING (flow, segment)
  GROUP BY q.flow, q.segment, q.n, q.q1, q.median, q.q3
)
SELECT wk.flow, wk.segment, wk.n, wk.q1, wk.median, wk.q3, wk.whisker_lo, wk.whisker_hi,
       COUNT(b.w) FILTER (WHERE b.w < wk.whisker_lo OR b.w > wk.whisker_hi)::BIGINT AS n_outliers,
       COALESCE(list(b.w ORDER BY b.w) FILTER (WHERE b.w < wk.whisker_lo OR b.w > wk.whisker_hi),
                []::DOUBLE[]) AS outliers
FROM wk JOIN b USING (flow, segment)
GROUP BY wk.flow, wk.segment, wk.n, wk.q1, wk.median, wk.q3, wk.whisker_lo, wk.whisker_hi
"""


def segment_predictions(predictions: DataFrame, keep=()) -> DataFrame:
    """(user_id, flow, segment, target, pred, pred_lo, pred_hi): two rows per input row.

    Columns named in ``keep`` are carried along before ``user_id``.
    """
    per_flow = F.array(*[
        F.struct(F.lit(flow).alias("flow"),
                 F.col(prefix).alias("target"),
                 F.col(f"{prefix}_pred").alias("pred"),
                 F.col(f"{prefix}_pred_lo").alias("pred_lo"),
                 F.col(f"{prefix}_pred_hi").alias("pred_hi"))
        for flow, prefix in FLOW_PREFIXES])
    segment = F.when(F.col("is_new_customer"), F.lit("new")).otherwise(F.lit("returning"))
    keep = list(keep)
    return (predictions.select(*keep, "user_id", segment.alias("segment"), F.inline(per_flow))
            .select(*keep, "user_id", "flow", "segment", "target", "pred", "pred_lo", "pred_hi"))


def scored(long: DataFrame) -> DataFrame:
    return long.where(F.col("target").isNotNull() & F.col("pred").isNotNull())


def metric_exprs() -> list:
    """n_scored, rmse, r2, mae and bound_coverage over scored rows."""
    t, p = F.col("target"), F.col("pred")
    err2 = (p - t) * (p - t)
    n = F.count(F.lit(1))
    sse = F.sum(err2)
    sst = F.var_pop(t) * n
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.try_divide(sse, sst)))
    covered = (F.col("pred_lo") <= t) & (t <= F.col("pred_hi"))
    return [
        n.alias("n_scored"),
        F.sqrt(F.avg(err2)).alias("rmse"),
        r2.alias("r2"),
        F.avg(F.abs(p - t)).alias("mae"),
        F.avg(F.when(covered, F.lit(1.0)).otherwise(F.lit(0.0))).alias("bound_coverage"),
    ]


def segment_metrics(long: DataFrame, extra_keys=()) -> DataFrame:
    """One row per (flow, segment) with at least one scored row."""
    keys = [*extra_keys, "flow", "segment"]
    return scored(long).groupBy(*keys).agg(*metric_exprs())


def bound_size(long: DataFrame) -> DataFrame:
    """Interval width per customer and flow; negative when the bounds cross."""
    return long.select("user_id", "flow", "segment",
                       (F.col("pred_hi") - F.col("pred_lo")).alias("bound_size"))


def union_segments(long: DataFrame) -> DataFrame:
    """Widths stacked under their flow and segment, with no customer column."""
    return bound_size(long).select("flow", "segment", "bound_size")


def predicted_vs_actual(long: DataFrame) -> DataFrame:
    """Points of a predicted-versus-actual chart; the identity line is implied."""
    return scored(long).select("user_id", "flow", "segment",
                               F.col("target").alias("actual"), F.col("pred").alias("predicted"))


def residuals(long: DataFrame) -> DataFrame:
    """Predicted minus actual against the actual total."""
    return scored(long).select("user_id", "flow", "segment", F.col("target").alias("actual"),
                               (F.col("pred") - F.col("target")).alias("residual"))


def box_stats(values: DataFrame, groups, value: str, with_outliers: bool = True) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Quartiles interpolate linearly.  Fences sit 1.5 interquartile ranges
    beyond the box; whiskers are the most extreme values inside the fences
    but never inside the box, and values beyond the whiskers are outliers.
    The quartiles come from :func:`exact_quantiles`; the fences are joined
    back (one row per group) and the whiskers and outliers are one more
    grouped aggregate.
    """
    groups = list(groups)
    v = F.col(value)
    present = values.where(v.isNotNull()).select(*groups, v.cast("double").alias(value))
    q = quantile_columns(exact_quantiles(present, groups, value, (0.25, 0.5, 0.75)),
                         groups, ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = q.withColumns({"_lo_fence": F.col("q1") - 1.5 * iqr,
                            "_hi_fence": F.col("q3") + 1.5 * iqr})
    whiskers = present.join(fenced, groups).groupBy(*groups, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.least(F.col("q1"), F.min(F.when(v >= F.col("_lo_fence"), v))).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.max(F.when(v <= F.col("_hi_fence"), v))).alias("whisker_hi"))
    outside = (v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))
    aggs = [F.count_if(outside).alias("n_outliers")]
    if with_outliers:
        aggs.append(F.coalesce(F.array_sort(F.collect_list(F.when(outside, v))),
                               F.array().cast("array<double>")).alias("outliers"))
    keys = [*groups, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi"]
    out = present.join(whiskers, groups).groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[a for a in ("n_outliers", "outliers")
                               if a == "n_outliers" or with_outliers])


def bound_size_box_stats(long: DataFrame, with_outliers: bool = True) -> DataFrame:
    """Box-plot statistics of interval width per flow and segment."""
    return box_stats(bound_size(long), ["flow", "segment"], "bound_size", with_outliers)


def approx_bound_size_box_stats(long: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact counts and approximate quartiles of interval width, one aggregate pass."""
    w = F.col("bound_size")
    return (bound_size(long).where(w.isNotNull()).groupBy("flow", "segment")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(w, [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("flow", "segment", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def predicted_vs_actual_grid(long: DataFrame, bins: int = 50) -> DataFrame:
    """The predicted-versus-actual chart as a density grid, for very many customers.

    Per (flow, segment) both axes share one range, from the smallest to the
    largest actual or predicted value, so the identity line is the grid's
    diagonal.  Output (flow, segment, actual_bin, predicted_bin, lo, width,
    n): the number of scored customers per cell, empty cells omitted; the
    maximum falls in the last bin.  The size of the result is bounded by
    ``bins`` squared per segment, whatever the number of customers.
    """
    pts = predicted_vs_actual(long)
    ranges = pts.groupBy("flow", "segment").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi"))
    # One row per (flow, segment): at most four.
    joined = pts.join(F.broadcast(ranges), ["flow", "segment"])
    width = (F.col("hi") - F.col("lo")) / bins

    def bin_of(c: str):
        return (F.when(F.col("hi") > F.col("lo"),
                       F.least(F.floor((F.col(c) - F.col("lo")) / width), F.lit(bins - 1)))
                .otherwise(F.lit(0)).cast("int"))

    return (joined.groupBy("flow", "segment", bin_of("actual").alias("actual_bin"),
                           bin_of("predicted").alias("predicted_bin"), "lo",
                           width.alias("width"))
            .agg(F.count(F.lit(1)).alias("n")))
