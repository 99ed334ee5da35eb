"""Month-by-month jobs against brute force, idempotent re-runs and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from ledgerlens import jobs
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators.flows import monthly_flow_cents
from ledgerlens.plans import incremental, serving
from ledgerlens.sources import versions

MONTHS = incremental.month_range(dt.date(2015, 1, 1), dt.date(2016, 9, 1))


def rows_of(df):
    return sorted(spark_rows(df)[1], key=repr)


def approx_equal(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u), abs(v))
            else:
                assert u == v


def test_refresh_equals_full_lookup_in_any_order(spark, sf0001, scratch):
    tx, v = jobs.transactions(spark, sf0001), jobs.load_vocabulary(spark, sf0001)
    want = rows_of(jobs.history_lookup(spark, sf0001))
    shuffled = MONTHS[10:] + MONTHS[:10]
    got = incremental.refresh_history_lookup(tx, v, shuffled, f"{scratch}/store")
    approx_equal(rows_of(got.drop("n_months")), want)
    # Merging a month again replaces its contribution: nothing changes.
    monthly = monthly_flow_cents(tx, v)
    m = MONTHS[5]
    incremental.merge_month(spark, monthly.where(F.col("month_year") == F.lit(m)), m,
                            f"{scratch}/store")
    approx_equal(rows_of(incremental.read_lookup(spark, f"{scratch}/store").drop("n_months")),
                 want)


def test_refresh_resumes_after_stop(spark, sf0001, scratch):
    tx, v = jobs.transactions(spark, sf0001), jobs.load_vocabulary(spark, sf0001)
    store = f"{scratch}/resume"
    incremental.refresh_history_lookup(tx, v, MONTHS[:7], store)
    assert len(versions.read_log(spark, store)) == 7
    out = incremental.refresh_history_lookup(tx, v, MONTHS, store)
    assert len(versions.read_log(spark, store)) == len(MONTHS)
    approx_equal(rows_of(out.drop("n_months")), rows_of(jobs.history_lookup(spark, sf0001)))


def test_backtest_month_equals_batch_scoring(spark, sf0001, scratch):
    tx, v, sc = (jobs.transactions(spark, sf0001), jobs.load_vocabulary(spark, sf0001),
                 jobs.scorer(spark, sf0001))
    months = [dt.date(2015, 3, 1), dt.date(2016, 7, 1)]
    out = incremental.backtest_monthly_scoring(tx, v, sc, months, f"{scratch}/bt")
    for m in months:
        want = ev.segment_metrics(ev.segment_predictions(serving.score_batch(tx, v, sc, m)))
        got = out.where(F.col("month_year") == F.lit(m)).drop("month_year")
        approx_equal(rows_of(got), rows_of(want.select(*got.columns)))
    # A restart skips written months and adds the new one.
    more = incremental.backtest_monthly_scoring(tx, v, sc, months + [dt.date(2016, 8, 1)],
                                                f"{scratch}/bt")
    assert len(versions.read_log(spark, f"{scratch}/bt")) == 3
    assert more.select("month_year").distinct().count() == 3


def test_upsert_keeps_latest_month_and_is_idempotent(spark, sf0001, scratch):
    tx, v, sc = (jobs.transactions(spark, sf0001), jobs.load_vocabulary(spark, sf0001),
                 jobs.scorer(spark, sf0001))
    months = incremental.month_range(dt.date(2016, 1, 1), dt.date(2016, 9, 1))
    store = f"{scratch}/serving"
    table = rows_of(incremental.upsert_serving_predictions(tx, v, sc, months, store))
    # Brute force: each customer's latest active month, scored as a batch.
    latest = {}
    for m in months:
        for r in serving.score_batch(tx, v, sc, m).collect():
            latest[r["user_id"]] = (m, r)
    assert len(table) == len(latest)
    for row in table:
        m, r = latest[row[0]]
        assert row[1] == m and row[2] == r["is_new_customer"]
        assert abs(row[3] - r["in_flow_sum_pred"]) <= 1e-6 * max(1.0, abs(r["in_flow_sum_pred"]))
    # Re-running an earlier month leaves the table unchanged.
    scored = incremental.scored_months(tx, v, sc).where(F.col("month_year") == F.lit(months[2]))
    incremental.upsert_month(spark, scored.withColumnRenamed("month_year", "scored_month")
                             .select(*incremental.SERVING_TABLE_COLUMNS), months[2], store)
    assert rows_of(incremental.read_serving_table(spark, store)) == table


def test_scoring_a_month_again_replaces_its_rows(spark, scratch):
    month = dt.date(2016, 7, 1)
    columns = incremental.SERVING_TABLE_COLUMNS
    for estimate in (9.0, 1.0, 5.0):
        rows = spark.createDataFrame([(1, month, False, *[estimate] * (len(columns) - 3))], columns)
        incremental.upsert_month(spark, rows, month, f"{scratch}/again")
        assert incremental.read_serving_table(spark, f"{scratch}/again").first()[-1] == estimate
