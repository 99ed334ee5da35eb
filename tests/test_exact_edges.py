"""Values at the edge of exactness: zero means, parts of a second, huge sums, unreadable text."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlens.operators import features, flows, history, profiling, series
from ledgerlens.sources import storage, tables, versions
from test_cases import VOCAB, tx_frame


def test_months_that_cancel_have_no_relative_deviation(spark):
    rows = [(1, dt.date(2016, m, 1), x, x) for m, x in ((1, 0.10), (2, 0.20), (3, -0.30))]
    monthly = spark.createDataFrame(rows, "user_id bigint, month_year date, in_flow_sum double, out_flow_sum double")
    assert {r.rel_std for r in series.flow_relative_std(monthly).collect()} == {None}


def test_times_within_a_second_are_distinct(spark):
    frame = spark.createDataFrame([(dt.datetime(2016, 1, 1, 0, 0, 0, i),) for i in (1, 2, 3)], "t timestamp")
    assert profiling.profile_table(frame).first().n_distinct == 3
    assert profiling.approx_distinct_counts(frame).first().approx_distinct == 3


@pytest.mark.parametrize(("kind", "text"), [("decimal(18,2)", "12,50"), ("int", "3.7"), ("bigint", "u1")])
def test_unreadable_text_fails_and_names_the_column(spark, kind, text):
    good = spark.createDataFrame([("4",), ("",), (None,)], "wanted string")
    assert [r.wanted is None for r in tables.bind_columns(good, {"wanted": kind}).collect()] == [False, True, True]
    frame = good.union(spark.createDataFrame([(text,)], "wanted string"))
    with pytest.raises(Exception, match="column wanted.*" + text):
        tables.bind_columns(frame, {"wanted": kind}).collect()


@pytest.mark.parametrize("sign", [1, -1])
def test_sums_beyond_64_bits_of_cents(spark, sign):
    tx = tx_frame(spark, [(1, "DEP", 1, "-9999999999999999.99"[sign > 0:])] * 12 + [(1, "DEP", 2, "0.01")])
    total = sign * 12 * 1e16
    got = flows.user_flow_totals(tx, VOCAB).first()
    assert got.in_flow_sum == pytest.approx(total, rel=1e-15) and got.out_flow_sum == 0
    assert flows.monthly_flow_cents(tx, VOCAB).first().in_cents == sign * 12 * 999999999999999999 + 1
    assert history.history_lookup(tx, VOCAB).first().prev_monthly_in_flow_avg == pytest.approx(total, rel=1e-15)
    assert features.activity_features(tx, VOCAB).first().type_shares[0] == 1


def test_damaged_log_is_not_an_empty_one(spark, scratch):
    assert versions.read_log(spark, scratch) == []
    versions.commit(spark, scratch, {"month": "2016-01-01"})
    assert [e["seq"] for e in versions.read_log(spark, scratch)] == [1]
    with open(os.path.join(scratch, "_log", "part-damaged.json"), "w", encoding="utf-8") as file:
        file.write('{"entry": "cut off')  # made up for the test
    with pytest.raises(Exception, match="(?i)malformed"):
        versions.read_log(spark, scratch)


def test_output_folders_on_a_default_file_system_that_is_not_local(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./store", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        for n in (3, 5):
            storage.write_table(spark.range(n), "/store/table")
            assert spark.read.parquet("/store/table").count() == n
        spark.range(1).write.parquet("/store/foreign")
        with pytest.raises(storage.ForeignOutputError):
            storage.write_table(spark.range(1), "/store/foreign")
    finally:
        conf.set("fs.defaultFS", before)
    assert storage.OUTPUT_MARKER in os.listdir(f"{scratch}/table")
