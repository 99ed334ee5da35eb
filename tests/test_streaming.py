"""Streaming totals and features against the batch jobs, with late rows and a restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import features, flows, history
from ledgerlens.sources.tables import TRANSACTION_COLUMNS
from ledgerlens.sources.vocab import Vocabulary
from ledgerlens.streaming import monthly

SCHEMA = ", ".join(f"{k} {v}" for k, v in TRANSACTION_COLUMNS.items())
VOCAB = Vocabulary(types=("DEP", "CARD"), directions=("In", "Out"), mcc_groups=(1, 2))


def row(i, user, day, booked, ttype, mcc, amount):
    amt = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (i, user, day, booked, ttype, mcc, amt, None, None)


# Made-up arrivals in booking order: the third file brings rows for months
# that earlier files already touched, one of them 90 days late, plus a copy.
ARRIVALS = [
    [row(1, 1, dt.date(2016, 1, 3), dt.datetime(2016, 1, 4), "DEP", None, 100),
     row(2, 1, dt.date(2016, 1, 9), dt.datetime(2016, 1, 10), "CARD", 1, 20),
     row(3, 2, dt.date(2016, 1, 9), dt.datetime(2016, 1, 11), "XFER", 7, 5)],
    [row(4, 1, dt.date(2016, 2, 1), dt.datetime(2016, 2, 2), "CARD", 2, 30),
     row(5, None, dt.date(2016, 2, 1), dt.datetime(2016, 2, 2), "DEP", None, 999),
     row(6, 2, None, dt.datetime(2016, 2, 3), "DEP", None, 7)],
    [row(7, 1, dt.date(2016, 1, 20), dt.datetime(2016, 4, 19), "DEP", None, 50),
     row(7, 1, dt.date(2016, 1, 20), dt.datetime(2016, 4, 19), "DEP", None, 50),
     row(8, 2, dt.date(2016, 2, 5), dt.datetime(2016, 4, 20), "CARD", None, None)],
]


def run_stream(spark, scratch, build, writer=monthly.upsert_writer):
    feed_dir, table, ckpt = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    for part, chunk in ((0, ARRIVALS[:2]), (1, ARRIVALS[2:])):
        for j, rows in enumerate(chunk):
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
                f"{feed_dir}/p{part}{j}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
            f"{feed_dir}/*")
        monthly.start_upsert(build(stream, VOCAB), table, ckpt, write=writer(table)).awaitTermination()
    return table


def everything(spark):
    return spark.createDataFrame([r for rows in ARRIVALS for r in rows], SCHEMA)


def test_streaming_totals_equal_batch_after_restart(spark, scratch):
    table = run_stream(spark, scratch, monthly.monthly_flow_totals_stream)
    got = sorted(map(tuple, monthly.read_upserted(spark, table).collect()))
    want = sorted(map(tuple, flows.monthly_flow_totals(everything(spark), VOCAB).collect()))
    assert got == want
    jan = [r for r in got if r[0] == 1 and r[1] == dt.date(2016, 1, 1)][0]
    assert jan[2] == 200.0 and jan[3] == 20.0


def test_streaming_features_equal_batch(spark, scratch):
    table = run_stream(spark, scratch, monthly.monthly_activity_stream)
    cols = ["user_id", "month_year", *features.ACTIVITY_COLUMNS]
    got = sorted(map(tuple, monthly.read_upserted(spark, table).select(*cols).collect()))
    want = sorted(map(tuple, features.monthly_activity_features(everything(spark), VOCAB)
                      .select(*cols).collect()))
    assert got == want


def test_streaming_averages_equal_batch_without_a_call_for_each_customer(spark, scratch):
    plans = []

    def writer(table):
        write = monthly.trailing_average_writer(table, f"{scratch}/totals")

        def noted(batch, batch_id):
            plans.append(batch._jdf.queryExecution().toString())
            write(batch, batch_id)
        return noted

    table = run_stream(spark, scratch, monthly.monthly_flow_cents_stream, writer)
    got = sorted(map(tuple, monthly.read_upserted(spark, table).collect()))
    want = sorted(map(tuple, history.trailing_flow_average(everything(spark), VOCAB).collect()))
    assert got == want
    assert len(plans) == 3 and not any("Pandas" in plan for plan in plans)


def test_late_month_corrects_the_averages_after_it(spark, scratch):
    write = monthly.trailing_average_writer(f"{scratch}/table", f"{scratch}/totals", months=2)
    schema = "user_id bigint, month_year date, in_cents bigint, out_cents bigint"
    months = [dt.date(2016, m, 1) for m in range(1, 8)]
    write(spark.createDataFrame([(u, m, 100 * m.month, 0) for u in (1, 2) for m in months if m.month != 3], schema), 0)
    for _ in range(2):  # the second time as after a failure
        write(spark.createDataFrame([(1, months[2], 900, 0)], schema), 1)
    changed = spark.read.parquet(f"{scratch}/table").where("_batch_id = 1")
    assert sorted((r.user_id, r.month_year.month, r.prev_monthly_in_flow_avg) for r in changed.collect()) == [
        (1, 3, 1.5), (1, 4, 5.5), (1, 5, 6.5)]


def test_snapshot_reads_equal_full_log(spark, scratch):
    table = f"{scratch}/table"
    first = spark.createDataFrame([(u, dt.date(2016, m, 1), 1.0) for u in range(20)
                                   for m in (1, 2)], "user_id bigint, month_year date, v double")
    monthly.upsert_writer(table)(first, 0)
    snap = monthly.snapshot_upserted(spark, table, f"{scratch}/snap")
    monthly.upsert_writer(table)(first.where("user_id < 5").withColumn("v", F.lit(2.0)), 1)
    full = sorted(map(tuple, monthly.read_upserted(spark, table).collect()))
    fast = sorted(map(tuple, monthly.read_upserted(spark, table, snapshot=snap).collect()))
    assert full == fast and sum(1 for r in full if r[2] == 2.0) == 10
