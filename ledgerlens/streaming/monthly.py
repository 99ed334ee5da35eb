"""Monthly flow totals and activity features kept current from a transaction stream.

The feed arrives in booking order, so a row booked months after its
transaction date must still update its own month: there is no watermark
and no row is ever dropped as late.  Each query is a stateful streaming
aggregation keyed by (customer, month) in update mode: every micro-batch
emits the full current values of the keys it touched.

Those rows are upserted into the output table by ``foreachBatch``: each
batch writes its rows into the table's ``_batch_id=N`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own earlier attempt instead of adding to it.  Because each row carries
the key's complete value (not a delta), the current table is simply the
latest row per key.  Progress and aggregation state live in the checkpoint,
so a stopped query resumes without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.flows import cents_to_double, month_start
from ledgerlens.operators.features import (
    activity_agg_exprs, activity_output_exprs, with_category_positions,
)
from ledgerlens.operators.flows import flow_sum_exprs
from ledgerlens.operators.history import TRAILING_MONTHS, with_trailing_history
from ledgerlens.sources.storage import write_table
from ledgerlens.sources.vocab import Vocabulary

BATCH_COLUMN = "_batch_id"
KEYS = ("user_id", "month_year")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keyed(feed: DataFrame) -> DataFrame:
    return (feed.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
            .withColumn("month_year", month_start()))


def monthly_flow_cents_stream(feed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Streaming exact monthly sums (``in_cents``/``out_cents``) in update mode."""
    return _keyed(feed).groupBy(*KEYS).agg(*flow_sum_exprs(vocab))


def monthly_flow_totals_stream(feed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Streaming (user_id, month_year, in_flow_sum, out_flow_sum) in update mode."""
    agg = monthly_flow_cents_stream(feed, vocab)
    return agg.select(*KEYS,
                      F.coalesce(cents_to_double("in_cents"), F.lit(0.0)).alias("in_flow_sum"),
                      F.coalesce(cents_to_double("out_cents"), F.lit(0.0)).alias("out_flow_sum"))


def monthly_activity_stream(feed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Streaming monthly activity features in update mode."""
    agg = with_category_positions(_keyed(feed), vocab).groupBy(*KEYS).agg(
        *activity_agg_exprs(vocab))
    return agg.select(*KEYS, *activity_output_exprs(vocab))


def upsert_writer(table: str):
    """A ``foreachBatch`` function writing each batch into its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(table))
    return write


def trailing_average_writer(table: str, totals: str, months: int = TRAILING_MONTHS):
    """A ``foreachBatch`` function that keeps each customer's trailing averages current in ``table``.

    It takes the updates of :func:`monthly_flow_cents_stream` and upserts them into
    ``totals``.  A row can come in months late and then changes the averages of the
    months after its own, so the averages of the batch's customers are taken from all
    their months, and those that the batch may have changed are upserted.  Every batch
    reads ``totals``, which holds one row for each month that a batch changed.
    """
    store, publish = upsert_writer(totals), upsert_writer(table)
    reach = Window.partitionBy("user_id").orderBy("month_year").rowsBetween(-months, 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        log = (batch.sparkSession.read.schema(batch.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")).schema)
               .parquet(totals))
        customers = log.where(F.col(BATCH_COLUMN) == batch_id).select("user_id").distinct()
        current = _latest(log.join(customers, "user_id", "left_semi"), KEYS)
        averages = with_trailing_history(current, months).withColumn("_last", F.max(BATCH_COLUMN).over(reach))
        publish(averages.where(F.col("_last") == batch_id)
                .select(*KEYS, "prev_monthly_in_flow_avg", "prev_monthly_out_flow_avg"), batch_id)
    return write


def start_upsert(updates: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None, write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Starts the update-mode query that upserts into ``table``, or that hands each batch to ``write``.

    With ``available_now`` the query processes what has arrived, in as many
    micro-batches as the source allows, and stops.
    """
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write or upsert_writer(table)))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps large streaming state in RocksDB on local disk instead of the JVM heap.

    Must be set before the first start of a query's checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values], BATCH_COLUMN)


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str] = KEYS,
                  snapshot: str | None = None) -> DataFrame:
    """The current table: for each key, the row of the latest batch that touched it.

    With ``snapshot`` (written by :func:`snapshot_upserted`) only the batches
    after the snapshot are read from the log; the partition filter prunes
    the older batch folders, so reading stays bounded as the log grows.
    """
    log = spark.read.parquet(table)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is not None:
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(upto)))
    return _latest(log, keys).drop(BATCH_COLUMN)


def snapshot_upserted(spark: SparkSession, table: str, snapshot: str,
                      keys: Sequence[str] = KEYS, previous: str | None = None) -> str:
    """Writes the current table, with the batch each row came from, to ``snapshot``.

    ``previous`` is an earlier snapshot to start from.  The log itself is
    left as it is.
    """
    log = spark.read.parquet(table)
    if previous is not None:
        base = spark.read.parquet(previous)
        upto = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is not None:
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(upto)))
    write_table(_latest(log, keys), snapshot)
    return snapshot
