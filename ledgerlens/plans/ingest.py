"""Ingest the raw transaction feed into a month-partitioned table.

The feed is bound by column name with declared types.  Rows without a
customer or a date cannot be placed in a customer-month and go to a
quarantine table with the reason; every other row is kept unchanged (no
trimming or case change) with its calendar month.  Output plus quarantine
equals the input as a multiset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.flows import month_start
from ledgerlens.sources.storage import write_table
from ledgerlens.sources.tables import TRANSACTION_COLUMNS, bind_columns, read_any

INGEST_COLUMNS = [*TRANSACTION_COLUMNS, "month_year"]

# The rows the month-partitioned table keeps, with their month.
INGEST_TRANSACTIONS_SQL = """
SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_year
FROM bank_transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
"""


def quarantine_reason():
    user_missing = F.col("user_id").isNull()
    date_missing = F.col("transaction_date").isNull()
    return (F.when(user_missing & date_missing, F.lit("missing user_id and transaction_date"))
            .when(user_missing, F.lit("missing user_id"))
            .when(date_missing, F.lit("missing transaction_date")))


def ingest_transactions(spark: SparkSession, source: str, out_dir: str,
                        fmt: str | None = None) -> dict[str, DataFrame]:
    """Binds, splits and writes the feed; returns the written tables reread.

    ``out_dir/transactions`` is partitioned by ``month_year`` and
    ``out_dir/quarantine`` holds the rejected rows with a ``reason``.  Both
    are replaced on rerun.  Every declared column is required.
    """
    feed = bind_columns(read_any(spark, source, fmt), TRANSACTION_COLUMNS, table="feed")
    tagged = feed.withColumn("_reason", quarantine_reason())
    good = (tagged.where(F.col("_reason").isNull()).drop("_reason")
            .withColumn("month_year", month_start()))
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    # Rebalancing by month lets adaptive execution size the write tasks: a hot
    # month is split and small ones are merged, instead of every task writing
    # a small file into every month's folder.
    write_table(good.hint("rebalance", "month_year"), f"{out_dir}/transactions",
                partition_by=("month_year",))
    write_table(bad, f"{out_dir}/quarantine")
    table = spark.read.parquet(f"{out_dir}/transactions").select(*INGEST_COLUMNS)
    return {"transactions": table, "quarantine": spark.read.parquet(f"{out_dir}/quarantine")}
