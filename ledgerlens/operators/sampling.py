"""Customer sampling, id-set filters and ordered exports.

Sampling is seeded and without replacement: every customer gets a
pseudo-random 64-bit key from a hash of the seed and the id, and the ``n``
smallest keys win.  The result depends only on the seed and the ids, never
on partitioning, and Spark keeps at most ``n`` rows per task while finding
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.flows import month_label_compact
from ledgerlens.operators.flows import MONTHLY_FLOW_TOTALS_SQL

DEFAULT_SEED = 20160701

# Distinct non-null customer ids.
DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM bank_transactions WHERE user_id IS NOT NULL"

# Monthly totals of the customers in the saved predictions.
FILTER_USERS_SQL = "WITH m AS (" + MONTHLY_FLOW_TOTALS_SQL + """)
SELECT * FROM m WHERE user_id IN (SELECT user_id FROM saved_predictions)
"""

# Every transaction, for the ordered export.
SORT_BY_DATE_SQL = "SELECT * FROM bank_transactions"


def distinct_users(tx: DataFrame) -> DataFrame:
    """One row per distinct non-null customer id."""
    return tx.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def sample_key(seed: int, id_col: str = "user_id"):
    return F.xxhash64(F.lit(seed), F.col(id_col))


def sample_users(frame: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, frame size)`` distinct ids, each equally likely.

    ``frame`` must hold distinct ids.  Ties of the hash key break on the id,
    so the same seed always gives the same set.
    """
    return (frame.select("user_id")
            .orderBy(sample_key(seed), F.col("user_id"))
            .limit(n))


def filter_users(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose customer is in ``ids``; repeated ids never repeat rows."""
    return df.join(ids.select("user_id").where(F.col("user_id").isNotNull()), "user_id",
                   "left_semi")


def sort_by_date(tx: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """All rows ordered by date ascending, null dates last; ties in any order.

    The global sort range-partitions its input.  A row id breaks ties, so a
    date (or a group of identical copies) holding a large share of the rows
    is split over several range partitions instead of landing in one task.
    """
    tie = "_sort_tie"
    return (tx.withColumn(tie, F.monotonically_increasing_id())
            .orderBy(F.asc_nulls_last(date_col), F.col(tie)).drop(tie))


def month_rows(tx: DataFrame, month: dt.date) -> DataFrame:
    """Rows dated in ``month``; the range filter reaches the Parquet scan."""
    start = month.replace(day=1)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    return tx.where((F.col("transaction_date") >= F.lit(start))
                    & (F.col("transaction_date") < F.lit(end)))


def sample_month_extract(tx: DataFrame, month: dt.date, n: int = 200,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """One month of transactions for a seeded sample of ``n`` customers, date ordered.

    Customers are drawn from every month, so some sampled customers have no
    rows in ``month``.  The sample is at most ``n`` ids, so the semi join
    broadcasts a side of bounded size.
    """
    ids = sample_users(distinct_users(tx), n, seed)
    rows = month_rows(tx, month).join(F.broadcast(ids), "user_id", "left_semi")
    return sort_by_date(rows.select(*tx.columns))


def user_trajectories(monthly: DataFrame, n: int = 50, seed: int = DEFAULT_SEED) -> DataFrame:
    """Monthly totals of ``n`` sampled customers with 'YYYYMM' month labels."""
    ids = sample_users(monthly.select("user_id").distinct(), n, seed)
    picked = monthly.join(F.broadcast(ids), "user_id", "left_semi")
    return picked.select("user_id", "month_year",
                         month_label_compact(F.col("month_year")).alias("month_label"),
                         "in_flow_sum", "out_flow_sum")
