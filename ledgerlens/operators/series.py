"""Statistics of each customer's monthly flow series.

The series is a customer's active months in month order; gaps are skipped,
so a lag counts rows, not calendar months.  One window pass adds the lagged
values and one grouped aggregate computes every per-customer statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import approx_describe, describe, safe_corr

FLOWS = (("inflow", "in_flow_sum"), ("outflow", "out_flow_sum"))

_MONTHLY_CTE = """
WITH f AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS month_year,
         CASE WHEN t.direction = 'In' THEN b.amount_internal_currency ELSE 0 END AS in_flow,
         CASE WHEN t.direction = 'Out' THEN b.amount_internal_currency ELSE 0 END AS out_flow
  FROM bank_transactions b
  LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t ON b.transaction_type = t.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
), m AS (
  SELECT user_id, month_year, CAST(COALESCE(SUM(in_flow), 0) AS DOUBLE) AS in_flow_sum,
         CAST(COALESCE(SUM(out_flow), 0) AS DOUBLE) AS out_flow_sum
  FROM f GROUP BY 1, 2
), long AS (
  SELECT user_id, month_year, 'inflow' AS flow, in_flow_sum AS x FROM m
  UNION ALL SELECT user_id, month_year, 'outflow', out_flow_sum FROM m
), lagged AS (
  SELECT *, LAG(x, 1) OVER (PARTITION BY user_id, flow ORDER BY month_year) AS x1,
            LAG(x, 2) OVER (PARTITION BY user_id, flow ORDER BY month_year) AS x2
  FROM long
)
"""

# Lag-1 and lag-2 autocorrelation per customer and flow.
FLOW_AUTOCORRELATION_SQL = _MONTHLY_CTE + """
SELECT user_id, flow,
  CASE WHEN regr_sxx(x, x1) > 0 AND regr_syy(x, x1) > 0
       THEN regr_sxy(x, x1) / sqrt(regr_sxx(x, x1) * regr_syy(x, x1)) END AS autocorr_lag1,
  CASE WHEN regr_sxx(x, x2) > 0 AND regr_syy(x, x2) > 0
       THEN regr_sxy(x, x2) / sqrt(regr_sxx(x, x2) * regr_syy(x, x2)) END AS autocorr_lag2
FROM lagged GROUP BY user_id, flow
"""

# Population standard deviation over mean per customer and flow.
FLOW_RELATIVE_STD_SQL = _MONTHLY_CTE + """
SELECT user_id, flow, stddev_pop(x) / NULLIF(avg(x), 0) AS rel_std
FROM long GROUP BY user_id, flow
"""

# Distribution summary of relative standard deviations per flow.
DESCRIBE_DISTRIBUTION_SQL = "WITH r AS (" + FLOW_RELATIVE_STD_SQL + """)
SELECT flow, COUNT(rel_std)::BIGINT AS count, AVG(rel_std) AS mean, STDDEV_SAMP(rel_std) AS std,
       MIN(rel_std) AS min, quantile_cont(rel_std, 0.25) AS p25, quantile_cont(rel_std, 0.5) AS p50,
       quantile_cont(rel_std, 0.75) AS p75, MAX(rel_std) AS max
FROM r GROUP BY flow
"""

# Per-customer series statistics in one row.
USER_SERIES_STATISTICS_SQL = "WITH a AS (" + FLOW_AUTOCORRELATION_SQL + "), r AS (" + \
    FLOW_RELATIVE_STD_SQL + "), n AS (" + _MONTHLY_CTE + """
SELECT user_id, COUNT(*)::BIGINT AS n_months FROM m GROUP BY user_id)
SELECT n.user_id, n.n_months,
  ai.autocorr_lag1 AS inflow_autocorr_lag1, ai.autocorr_lag2 AS inflow_autocorr_lag2,
  ao.autocorr_lag1 AS outflow_autocorr_lag1, ao.autocorr_lag2 AS outflow_autocorr_lag2,
  ri.rel_std AS inflow_rel_std, ro.rel_std AS outflow_rel_std
FROM n
JOIN a ai ON ai.user_id = n.user_id AND ai.flow = 'inflow'
JOIN a ao ON ao.user_id = n.user_id AND ao.flow = 'outflow'
JOIN r ri ON ri.user_id = n.user_id AND ri.flow = 'inflow'
JOIN r ro ON ro.user_id = n.user_id AND ro.flow = 'outflow'
"""

# Summaries of the four autocorrelations side by side.
AUTOCORR_SUMMARY_SQL = "WITH a AS (" + FLOW_AUTOCORRELATION_SQL + """),
v AS (
  SELECT 'inflow_autocorr_lag1' AS col, autocorr_lag1 AS x FROM a WHERE flow = 'inflow'
  UNION ALL SELECT 'inflow_autocorr_lag2', autocorr_lag2 FROM a WHERE flow = 'inflow'
  UNION ALL SELECT 'outflow_autocorr_lag1', autocorr_lag1 FROM a WHERE flow = 'outflow'
  UNION ALL SELECT 'outflow_autocorr_lag2', autocorr_lag2 FROM a WHERE flow = 'outflow'
), s AS (
  SELECT col, CAST(COUNT(x) AS DOUBLE) AS c, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS mn,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
         MAX(x) AS mx
  FROM v GROUP BY col
), st AS (
  SELECT * FROM (VALUES ('count', 0), ('mean', 1), ('std', 2), ('min', 3), ('25%', 4), ('50%', 5),
                        ('75%', 6), ('max', 7)) t(statistic, i)
), cell AS (
  SELECT st.statistic, s.col,
    CASE st.i WHEN 0 THEN s.c WHEN 1 THEN s.mean WHEN 2 THEN s.std WHEN 3 THEN s.mn
              WHEN 4 THEN s.q1 WHEN 5 THEN s.q2 WHEN 6 THEN s.q3 ELSE s.mx END AS val
  FROM st CROSS JOIN s
)
SELECT statistic,
  MAX(val) FILTER (WHERE col = 'inflow_autocorr_lag1') AS inflow_autocorr_lag1,
  MAX(val) FILTER (WHERE col = 'inflow_autocorr_lag2') AS inflow_autocorr_lag2,
  MAX(val) FILTER (WHERE col = 'outflow_autocorr_lag1') AS outflow_autocorr_lag1,
  MAX(val) FILTER (WHERE col = 'outflow_autocorr_lag2') AS outflow_autocorr_lag2
FROM cell GROUP BY statistic
"""


def user_series_statistics(monthly: DataFrame) -> DataFrame:
    """One row per customer: active months, lag-1/lag-2 autocorrelations, relative stds.

    Autocorrelation is Pearson's r of (x_i, x_(i-k)), each side centred on
    its own mean; null with fewer than two pairs or a constant side.  The
    relative standard deviation divides the population standard deviation
    by the mean; a zero mean gives null.
    """
    w = Window.partitionBy("user_id").orderBy("month_year")
    lagged = monthly.select(
        "user_id", "in_flow_sum", "out_flow_sum",
        *[F.lag(c, k).over(w).alias(f"{c}_lag{k}") for _, c in FLOWS for k in (1, 2)])
    aggs = [F.count(F.lit(1)).alias("n_months")]
    for flow, c in FLOWS:
        for k in (1, 2):
            aggs.append(safe_corr(F.col(c), F.col(f"{c}_lag{k}")).alias(f"{flow}_autocorr_lag{k}"))
    for flow, c in FLOWS:
        # Whether the mean is 0 is decided on exact cents: doubles may leave a tiny rest.
        total = F.sum(F.round(F.col(c) * 100).cast("decimal(28,0)"))
        aggs.append(F.when(total != 0, F.try_divide(F.stddev_pop(c), F.avg(c))).alias(f"{flow}_rel_std"))
    return lagged.groupBy("user_id").agg(*aggs)


def _per_flow(stats: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Two rows per customer, one per flow, from the wide statistics."""
    structs = F.array(*[
        F.struct(F.lit(flow).alias("flow"),
                 *[F.col(f"{flow}_{src}").alias(dst) for dst, src in fields.items()])
        for flow, _ in FLOWS])
    return stats.select("user_id", F.inline(structs))


def flow_autocorrelation(monthly: DataFrame) -> DataFrame:
    """(user_id, flow, autocorr_lag1, autocorr_lag2), two rows per customer."""
    return _per_flow(user_series_statistics(monthly),
                     {"autocorr_lag1": "autocorr_lag1", "autocorr_lag2": "autocorr_lag2"})


def flow_relative_std(monthly: DataFrame) -> DataFrame:
    """(user_id, flow, rel_std), two rows per customer."""
    return _per_flow(user_series_statistics(monthly), {"rel_std": "rel_std"})


def describe_distribution(rel_std: DataFrame) -> DataFrame:
    """Per flow: count, mean, sample std, min, exact quartiles and max of rel_std."""
    return describe(rel_std, ["flow"], "rel_std")


def approx_describe_distribution(rel_std: DataFrame) -> DataFrame:
    """As :func:`describe_distribution` with approximate quartiles."""
    return approx_describe(rel_std, ["flow"], "rel_std")


AUTOCORR_COLUMNS = ("inflow_autocorr_lag1", "inflow_autocorr_lag2",
                    "outflow_autocorr_lag1", "outflow_autocorr_lag2")
STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def autocorr_summary(autocorr: DataFrame) -> DataFrame:
    """Eight summary rows with the four autocorrelations as columns."""
    long = autocorr.select(F.inline(F.array(*[
        F.struct(F.lit(f"{flow}_autocorr_lag{k}").alias("series"),
                 F.when(F.col("flow") == flow, F.col(f"autocorr_lag{k}")).alias("x"))
        for flow, _ in FLOWS for k in (1, 2)])))
    # Each input row carries its value under its own flow only.
    stats = describe(long, ["series"], "x")
    cells = stats.select("series", F.inline(F.array(*[
        F.struct(F.lit(name).alias("statistic"), F.col(src).cast("double").alias("value"))
        for name, src in zip(STATISTICS, ("count", "mean", "std", "min", "p25", "p50", "p75",
                                          "max"))])))
    order = F.create_map(*[x for i, s in enumerate(STATISTICS) for x in (F.lit(s), F.lit(i))])
    return (cells.groupBy("statistic")
            .agg(*[F.max(F.when(F.col("series") == c, F.col("value"))).alias(c)
                   for c in AUTOCORR_COLUMNS])
            .withColumn("_order", order[F.col("statistic")])
            .orderBy("_order").drop("_order"))
