"""Customer history: the serving lookup, trailing averages and the new flag.

Two definitions of history share the same column names.  Training rows use
the mean of up to five preceding active months (a window over the monthly
series).  Serving uses the mean over all active months, optionally before a
cutoff month, so a scored month never leaks into its own history.  Gaps are
skipped, never zero-filled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.flows import cents_to_double
from ledgerlens.operators.flows import monthly_flow_cents
from ledgerlens.sources.vocab import Vocabulary

# Mean monthly flows per customer over all active months.
HISTORY_LOOKUP_SQL = """
WITH f AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS month_year,
         CASE WHEN t.direction = 'In' THEN b.amount_internal_currency ELSE 0 END AS in_flow,
         CASE WHEN t.direction = 'Out' THEN b.amount_internal_currency ELSE 0 END AS out_flow
  FROM bank_transactions b
  LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t ON b.transaction_type = t.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
), m AS (
  SELECT user_id, month_year, COALESCE(SUM(in_flow), 0) AS i, COALESCE(SUM(out_flow), 0) AS o
  FROM f GROUP BY 1, 2
)
SELECT user_id, CAST(SUM(i) AS DOUBLE) / COUNT(*) AS prev_monthly_in_flow_avg,
       CAST(SUM(o) AS DOUBLE) / COUNT(*) AS prev_monthly_out_flow_avg
FROM m GROUP BY user_id
"""

# The lookup with the number of active months per customer.
HISTORY_LOOKUP_WITH_MONTHS_SQL = ("SELECT h.*, n.n_months FROM (" + HISTORY_LOOKUP_SQL + """) h
JOIN (SELECT user_id, COUNT(DISTINCT date_trunc('month', transaction_date))::BIGINT AS n_months
      FROM bank_transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY user_id) n USING (user_id)
""")

# Mean of up to five preceding active months per customer-month.
TRAILING_FLOW_AVERAGE_SQL = """
WITH f AS (
  SELECT b.user_id, CAST(date_trunc('month', b.transaction_date) AS DATE) AS month_year,
         CASE WHEN t.direction = 'In' THEN b.amount_internal_currency ELSE 0 END AS in_flow,
         CASE WHEN t.direction = 'Out' THEN b.amount_internal_currency ELSE 0 END AS out_flow
  FROM bank_transactions b
  LEFT JOIN (SELECT DISTINCT type, direction FROM transaction_types) t ON b.transaction_type = t.type
  WHERE b.user_id IS NOT NULL AND b.transaction_date IS NOT NULL
), m AS (
  SELECT user_id, month_year, COALESCE(SUM(in_flow), 0) AS i, COALESCE(SUM(out_flow), 0) AS o
  FROM f GROUP BY 1, 2
)
SELECT user_id, month_year,
  CAST(SUM(i) OVER w AS DOUBLE) / NULLIF(COUNT(*) OVER w, 0) AS prev_monthly_in_flow_avg,
  CAST(SUM(o) OVER w AS DOUBLE) / NULLIF(COUNT(*) OVER w, 0) AS prev_monthly_out_flow_avg
FROM m
WINDOW w AS (PARTITION BY user_id ORDER BY month_year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

# First active month of each customer is new.
FLAG_NEW_CUSTOMER_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_year
  FROM bank_transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT user_id, month_year,
       month_year = MIN(month_year) OVER (PARTITION BY user_id) AS is_new_customer
FROM m
"""

TRAILING_MONTHS = 5


def _as_date(month) -> dt.date:
    if isinstance(month, dt.date):
        return month.replace(day=1)
    return dt.date.fromisoformat(str(month)[:7] + "-01")


def history_from_monthly(monthly: DataFrame, cutoff=None) -> DataFrame:
    """Mean monthly flows per customer from exact monthly sums (``in_cents``/``out_cents``).

    With ``cutoff`` only months before it count, and customers without such
    a month are omitted.
    """
    if cutoff is not None:
        monthly = monthly.where(F.col("month_year") < F.lit(_as_date(cutoff)))
    zero = F.lit(0).cast("bigint")
    return monthly.groupBy("user_id").agg(
        (cents_to_double(F.sum(F.coalesce("in_cents", zero))) / F.count(F.lit(1)))
        .alias("prev_monthly_in_flow_avg"),
        (cents_to_double(F.sum(F.coalesce("out_cents", zero))) / F.count(F.lit(1)))
        .alias("prev_monthly_out_flow_avg"),
        F.count(F.lit(1)).alias("n_months"),
    )


def history_lookup(tx: DataFrame, vocab: Vocabulary, cutoff=None) -> DataFrame:
    """The serving history lookup: mean monthly inflow and outflow per customer.

    ``cutoff`` (a month) restricts history to months before it; the date
    filter reaches the Parquet scan.
    """
    if cutoff is not None:
        tx = tx.where(F.col("transaction_date") < F.lit(_as_date(cutoff)))
    return (history_from_monthly(monthly_flow_cents(tx, vocab), cutoff)
            .select("user_id", "prev_monthly_in_flow_avg", "prev_monthly_out_flow_avg"))


def trailing_window(months: int = TRAILING_MONTHS):
    return (Window.partitionBy("user_id").orderBy("month_year")
            .rowsBetween(-months, -1))


def with_trailing_history(monthly: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Adds the trailing averages and ``is_new_customer`` to exact monthly sums.

    The window covers up to ``months`` preceding active months and excludes
    the current one, so changing a month never changes it or earlier ones.
    The first active month has no history and is new.
    """
    w = trailing_window(months)
    zero = F.lit(0).cast("bigint")
    n_prev = F.count(F.lit(1)).over(w)
    in_avg = F.try_divide(cents_to_double(F.sum(F.coalesce("in_cents", zero)).over(w)), n_prev)
    out_avg = F.try_divide(cents_to_double(F.sum(F.coalesce("out_cents", zero)).over(w)), n_prev)
    return monthly.withColumns({
        "prev_monthly_in_flow_avg": in_avg,
        "prev_monthly_out_flow_avg": out_avg,
        "is_new_customer": n_prev == 0,
    })


def trailing_flow_average(tx: DataFrame, vocab: Vocabulary,
                          months: int = TRAILING_MONTHS) -> DataFrame:
    """Per customer-month, mean flows of up to ``months`` preceding active months."""
    return (with_trailing_history(monthly_flow_cents(tx, vocab), months)
            .select("user_id", "month_year", "prev_monthly_in_flow_avg",
                    "prev_monthly_out_flow_avg"))


def flag_new_customer(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per customer-month, true for the customer's first active month."""
    return (with_trailing_history(monthly_flow_cents(tx, vocab))
            .select("user_id", "month_year", "is_new_customer"))
