"""Directions, flows, calendar months and flow totals.

A transaction's direction comes from the type vocabulary, never from the
stale ``direction`` column of the feed.  Inflow is the amount of an 'In'
type and outflow that of an 'Out' type; every other direction, including
'Neutral' and lower-case 'in', counts towards neither.  Totals are exact
decimal sums cast to double, so they do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.flows import (
    cents_sum_as_double, cents_to_double, direction_expr, in_cents_expr, in_flow_expr,
    month_label_compact, month_label_dash, month_start, out_cents_expr, out_flow_expr, sum_cents,
)
from ledgerlens.sources.vocab import Vocabulary

# Direction of each transaction from the vocabulary; DuckDB over the same tables.
TAG_DIRECTION_SQL = """
SELECT b.row_idx, b.transaction_type, t.direction
FROM bank_transactions b
LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t
  ON b.transaction_type = t.type
"""

# Inflow and outflow of each transaction.
SPLIT_FLOWS_SQL = """
SELECT b.row_idx, t.direction,
       CASE WHEN t.direction = 'In' THEN b.amount_internal_currency ELSE 0 END::DECIMAL(18,2) AS in_flow,
       CASE WHEN t.direction = 'Out' THEN b.amount_internal_currency ELSE 0 END::DECIMAL(18,2) AS out_flow
FROM bank_transactions b
LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t
  ON b.transaction_type = t.type
"""

# Calendar month of each transaction.
MONTH_BUCKET_SQL = """
SELECT row_idx, transaction_date, CAST(date_trunc('month', transaction_date) AS DATE) AS month_year
FROM bank_transactions
"""

# Report labels of each month present.
MONTH_LABELS_SQL = """
SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month_year,
       strftime(transaction_date, '%Y-%m') AS label_dash,
       strftime(transaction_date, '%Y%m') AS label_compact
FROM bank_transactions WHERE transaction_date IS NOT NULL
"""

_FLOWS_CTE = """
WITH f AS (
  SELECT b.user_id, b.transaction_date,
         CASE WHEN t.direction = 'In' THEN b.amount_internal_currency ELSE 0 END AS in_flow,
         CASE WHEN t.direction = 'Out' THEN b.amount_internal_currency ELSE 0 END AS out_flow
  FROM bank_transactions b
  LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t
    ON b.transaction_type = t.type
  WHERE b.user_id IS NOT NULL
)
"""

# Inflow and outflow totals per customer over all dates.
USER_FLOW_TOTALS_SQL = _FLOWS_CTE + """
SELECT user_id, CAST(COALESCE(SUM(in_flow), 0) AS DOUBLE) AS in_flow_sum,
       CAST(COALESCE(SUM(out_flow), 0) AS DOUBLE) AS out_flow_sum
FROM f GROUP BY user_id
"""

# Inflow and outflow totals per customer and calendar month.
MONTHLY_FLOW_TOTALS_SQL = _FLOWS_CTE + """
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_year,
       CAST(COALESCE(SUM(in_flow), 0) AS DOUBLE) AS in_flow_sum,
       CAST(COALESCE(SUM(out_flow), 0) AS DOUBLE) AS out_flow_sum
FROM f WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

# Mean monthly totals over the customers active in each month.
MONTHLY_FLOW_MEANS_SQL = "WITH m AS (" + MONTHLY_FLOW_TOTALS_SQL + """)
SELECT month_year, AVG(in_flow_sum) AS in_flow_sum_mean, AVG(out_flow_sum) AS out_flow_sum_mean
FROM m GROUP BY month_year
"""

# Monthly means as long (month, variable, value) rows.
UNPIVOT_MONTHLY_MEANS_SQL = "WITH mm AS (" + MONTHLY_FLOW_MEANS_SQL + """)
SELECT strftime(month_year, '%Y-%m') AS month_year, 'in_flow_sum_mean' AS variable, in_flow_sum_mean AS value FROM mm
UNION ALL
SELECT strftime(month_year, '%Y-%m'), 'out_flow_sum_mean', out_flow_sum_mean FROM mm
"""


def tag_direction(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every transaction with the direction of its type; unknown or null types give null."""
    return tx.withColumn("direction", direction_expr(vocab))


def with_flows(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Adds ``direction`` (from the vocabulary), ``in_flow`` and ``out_flow``."""
    direction = direction_expr(vocab)
    return tx.withColumns({
        "direction": direction,
        "in_flow": in_flow_expr(direction),
        "out_flow": out_flow_expr(direction),
    })


def split_flows(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """row_idx, direction and the decimal inflow and outflow of every transaction."""
    return with_flows(tx, vocab).select("row_idx", "direction", "in_flow", "out_flow")


def month_bucket(tx: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Adds ``month_year``, the first day of the transaction's month."""
    return tx.withColumn("month_year", month_start(date_col))


def month_labels(tx: DataFrame) -> DataFrame:
    """One row per month present, with 'YYYY-MM' and 'YYYYMM' labels."""
    months = (tx.where(F.col("transaction_date").isNotNull())
              .select(month_start().alias("month_year")).distinct())
    return months.select(
        "month_year",
        month_label_dash(F.col("month_year")).alias("label_dash"),
        month_label_compact(F.col("month_year")).alias("label_compact"),
    )


def flow_sum_exprs(vocab: Vocabulary) -> list:
    """Aggregate expressions for the exact flow sums in cents (``in_cents``, ``out_cents``)."""
    direction = direction_expr(vocab)
    return [
        sum_cents(in_cents_expr(direction)).alias("in_cents"),
        sum_cents(out_cents_expr(direction)).alias("out_cents"),
    ]


def flow_totals_from_cents(df: DataFrame) -> DataFrame:
    """Adds the double totals ``in_flow_sum``/``out_flow_sum`` from the cent sums."""
    return (df.withColumn("in_flow_sum", F.coalesce(cents_to_double("in_cents"), F.lit(0.0)))
              .withColumn("out_flow_sum", F.coalesce(cents_to_double("out_cents"), F.lit(0.0))))


def user_flow_totals(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Inflow and outflow totals per customer over all given rows, dates ignored.

    Null customers are dropped; a customer with nothing to sum gets 0.
    """
    direction = direction_expr(vocab)
    return (tx.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(cents_sum_as_double(in_cents_expr(direction)).alias("in_flow_sum"),
                 cents_sum_as_double(out_cents_expr(direction)).alias("out_flow_sum")))


def monthly_flow_cents(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(user_id, month_year, in_cents, out_cents): exact monthly sums in cents.

    Rows without a customer or a date are dropped.  Months without rows have
    no row.  A partial aggregate runs before the shuffle, so a customer
    holding a large share of rows does not make one task hot.
    """
    return (tx.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy("user_id", month_start().alias("month_year"))
            .agg(*flow_sum_exprs(vocab)))


def monthly_flow_totals(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Inflow and outflow totals per customer and calendar month."""
    return (flow_totals_from_cents(monthly_flow_cents(tx, vocab))
            .select("user_id", "month_year", "in_flow_sum", "out_flow_sum"))


def monthly_flow_means(monthly: DataFrame) -> DataFrame:
    """Per month, the mean totals over the customers active in that month."""
    return monthly.groupBy("month_year").agg(
        F.avg("in_flow_sum").alias("in_flow_sum_mean"),
        F.avg("out_flow_sum").alias("out_flow_sum_mean"))


def unpivot_monthly_means(means: DataFrame) -> DataFrame:
    """Long (month label, variable, value) rows for trend charts."""
    labelled = means.withColumn("month_year", month_label_dash(F.col("month_year")))
    return labelled.unpivot("month_year", ["in_flow_sum_mean", "out_flow_sum_mean"],
                            "variable", "value")
