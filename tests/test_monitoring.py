"""Drift, accuracy trends, period summaries and the panel as booked, against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import duck
from ledgerlens import jobs
from ledgerlens.operators import drift, flows, periods, profiling
from ledgerlens.plans import incremental, panel, serving


@pytest.mark.parametrize("ranges", [1, 7])
def test_drift_equals_brute_force(spark, ranges):
    """Made-up values with many ties, missing ones, rounding noise and a feature that one side lacks."""
    draw = random.Random(ranges)
    def side(n, shift):
        return [(draw.choice([None, 0.0, 0.5, 1 / 3, draw.random() + shift]), draw.gauss(shift, 1), None if shift else 1.0,
                 [0.3, 0.1 + 0.2][shift > 0] * draw.randrange(3)) for _ in range(n)]
    schema = "a double, b double, c double, d double"
    left, right = side(300, 0.0), side(200, 0.4)
    frames = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    found = {r.feature: r for r in drift.feature_drift(*frames, {c: F.col(c) for c in "abcd"}, ranges).collect()}
    for i, name in enumerate("abcd"):
        one, two = ([round(r[i], 12) for r in rows if r[i] is not None] for rows in (left, right))
        assert (found[name].n_baseline, found[name].n_batch) == (len(one), len(two))
        if not two:
            assert found[name].drift is None and found[name].mean_batch is None
            continue
        want = max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in two) / len(two)) for x in one + two)
        assert found[name].drift == pytest.approx(want, abs=1e-12)
        assert found[name].mean_baseline == pytest.approx(sum(one) / len(one))


def test_trend_compares_adjacent_months_only(spark):
    rows = [("inflow", "new", dt.date(2016, m, 1), 5, r, None, float(m), 0.5) for m, r in ((1, 1.0), (2, 4.0), (4, 5.0), (5, None))]
    metrics = spark.createDataFrame(rows, "flow string, segment string, month_year date, n_scored bigint, "
                                          "rmse double, r2 double, mae double, bound_coverage double")
    found = incremental.accuracy_trend(metrics).orderBy("month_year").collect()
    assert [r.month_label for r in found] == ["2016-01", "2016-02", "2016-04", "2016-05"]
    assert [r.rmse_change for r in found] == [None, 3.0, None, None]
    assert [r.mae_change for r in found] == [None, 1.0, None, 1.0]
    assert all(r.r2_change is None for r in found)


def test_period_quantiles_keep_their_ranks(spark, scratch):
    """Made-up totals of three months, one of them with two customers only."""
    draw = random.Random(1)
    months = [dt.date(2016, m, 1) for m in (1, 2, 3, 4)]
    rows = [(i, month, int(draw.lognormvariate(8, 3)) * draw.choice([0, 1, 1, -1]), i) for month, n in
            zip(months, (3000, 2, 700)) for i in range(n)]
    monthly = spark.createDataFrame(rows, "user_id bigint, month_year date, in_cents bigint, out_cents bigint")
    monthly = monthly.withColumns({c: F.col(c).cast("decimal(28,0)") for c in ("in_cents", "out_cents")})
    store = periods.store_summaries(monthly, f"{scratch}/store")
    found = periods.describe_periods(spark, store, months).collect()
    assert len(found) == 2 * 9  # all but the single month without a row
    for r in found:
        own = sorted(row[2 if r.flow == "inflow" else 3] / 100 for row in rows if r.first_month <= row[1] <= r.last_month)
        assert (r.n, r.min, r.max) == (len(own), own[0], own[-1]) and r.mean == pytest.approx(sum(own) / len(own))
        for name, p in periods.QUANTILES.items():
            assert sum(v < r[name] for v in own) < (p + 0.01) * r.n + 1
            assert sum(v > r[name] for v in own) < (1 - p + 0.01) * r.n + 1
    periods.store_summaries(monthly.where("month_year = '2016-02-01'").limit(1), store)
    again = {(r.flow, r.first_month, r.last_month): r for r in periods.describe_periods(spark, store, months).collect()}
    assert again["inflow", months[1], months[1]].n == 1
    assert all(again[r.flow, r.first_month, r.last_month] == r for r in found if r.last_month < months[1] or r.first_month > months[1])


def test_panel_as_booked_equals_a_panel_for_each_close(spark, odd):
    tx, vocab = jobs.transactions(spark, odd).where("user_id % 5 = 0"), jobs.load_vocabulary(spark, odd)
    found = panel.as_booked_panel(tx, vocab).persist()
    totals = flows.monthly_flow_totals(tx, vocab)
    for month, close in ((dt.date(2015, 1, 1), "2015-02-01"), (dt.date(2016, 3, 1), "2016-04-01")):
        known = panel.join_training_panel(tx.where(F.col("booked_at") < F.lit(close).cast("timestamp")), vocab)
        want = (known.where(F.col("month_year") == F.lit(month)).drop("in_flow_sum", "out_flow_sum")
                .join(totals, ["user_id", "month_year"]).select(*found.columns))
        one, two = (sorted(spark_rows(df)[1], key=lambda r: r[0]) for df in (found.where(F.col("month_year") == F.lit(month)), want))
        assert one and one == two


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_gaps_and_explanations(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(jobs.vocabulary_gaps(spark, data), duck(data), profiling.VOCABULARY_GAPS_SQL, ["kind", "value"])
    assert_same(jobs.explain_predictions(spark, data), duck(data), serving.EXPLAIN_POINT_SQL,
                ["user_id", "flow", "position"])
