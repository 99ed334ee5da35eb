"""Hand-computed cases for features, series, evaluation and pruning."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import features, flows, history, series
from ledgerlens.operators.selection import greedy_prune
from ledgerlens.sources.tables import TRANSACTION_COLUMNS
from ledgerlens.sources.vocab import Vocabulary

JULY = dt.date(2016, 7, 5)
SCHEMA = ", ".join(f"{k} {v}" for k, v in TRANSACTION_COLUMNS.items())


def tx_frame(spark, rows):
    """(user, type, mcc, amount[, date]) tuples as a transaction table."""
    full = []
    for i, r in enumerate(rows):
        user, ttype, mcc, amount = r[:4]
        date = r[4] if len(r) > 4 else JULY
        amt = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
        full.append((i, user, date, None, ttype, mcc, amt, None, None))
    return spark.createDataFrame(full, SCHEMA)


VOCAB = Vocabulary(types=("DEP", "CARD", "FEE"), directions=("In", "Out", "Out"),
                   mcc_groups=(1, 2, 3))

FEATURE_ROWS = [
    (1, "DEP", None, 100), (1, "CARD", 1, 30), (1, "CARD", 1, 20), (1, "CARD", 2, 50),
    (2, "XFER", 9, 40), (2, None, 1, 50), (2, "CARD", 1, 10),
    (3, "CARD", 2, 0),
    (4, "DEP", None, None),
    (None, "DEP", None, 999),
]

EXPECTED_FEATURES = {
    1: ([1, 3, 0], [0.5, 0.5, 0.0], 2, [2, 1, 0, 1], [0.25, 0.25, 0.0, 0.5], 3, 100.0, 100.0),
    2: ([0, 1, 0], [0.0, 0.2, 0.0], 2, [2, 0, 0, 0], [0.6, 0.0, 0.0, 0.0], 2, 0.0, 10.0),
    3: ([0, 1, 0], [0.0, None, 0.0], 1, [0, 1, 0, 0], [0.0, None, 0.0, 0.0], 1, 0.0, 0.0),
    4: ([1, 0, 0], [None, 0.0, 0.0], 1, [0, 0, 0, 1], [0.0, 0.0, 0.0, None], 1, 0.0, 0.0),
}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_activity_features_and_flows(spark):
    tx = tx_frame(spark, FEATURE_ROWS)
    got = {r["user_id"]: r for r in features.activity_features(tx, VOCAB).collect()}
    totals = {r["user_id"]: r for r in flows.user_flow_totals(tx, VOCAB).collect()}
    assert set(got) == set(EXPECTED_FEATURES)
    for user, (tc, ts, nt, mc, ms, nm, i, o) in EXPECTED_FEATURES.items():
        row = got[user]
        assert list(row["type_counts"]) == tc
        assert all(close(a, b) for a, b in zip(row["type_shares"], ts)), row["type_shares"]
        assert row["num_ttypes_seen"] == nt
        assert list(row["mcc_counts"]) == mc
        assert all(close(a, b) for a, b in zip(row["mcc_shares"], ms)), row["mcc_shares"]
        assert row["num_mcc_groups_seen"] == nm
        assert totals[user]["in_flow_sum"] == i and totals[user]["out_flow_sum"] == o


def test_tasks_get_no_more_months_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 20)
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(200)]
    tx = tx_frame(spark, [(user, "CARD", 1, 5, month) for user in range(10) for month in months])
    found = features.monthly_activity_features(tx, VOCAB).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 2000
    assert max(r["count"] for r in found) <= 60


def test_shares_sum_to_one_with_full_vocabulary(spark):
    rows = [(1, "DEP", 1, 10), (1, "CARD", 2, 30), (1, "FEE", 3, 60), (2, "CARD", 1, 5)]
    row = {r["user_id"]: r for r in features.activity_features(tx_frame(spark, rows),
                                                               VOCAB).collect()}
    for r in row.values():
        assert close(sum(r["type_shares"]), 1.0)
        assert close(sum(r["mcc_shares"]), 1.0)


def test_join_history_flags(spark):
    from ledgerlens.plans.serving import _with_history
    tx = tx_frame(spark, FEATURE_ROWS)
    hist = spark.createDataFrame([(1, 80.0, 90.0), (3, 0.0, 0.0), (9, 1.0, 1.0)],
                                 "user_id bigint, prev_monthly_in_flow_avg double, "
                                 "prev_monthly_out_flow_avg double")
    out = {r["user_id"]: r["is_new_customer"]
           for r in _with_history(features.activity_features(tx, VOCAB), hist).collect()}
    assert out == {1: False, 2: True, 3: False, 4: True}


def month_series(spark, values_by_user):
    rows = []
    for user, months in values_by_user.items():
        for month, value in months:
            rows.append((user, "DEP", None, value, dt.date(2016, month, 3)))
    return tx_frame(spark, rows)


SERIES = {
    1: [(1, 10), (2, 20), (3, 30), (5, 40), (6, 50), (7, 60), (8, 70)],
    2: [(1, 5), (2, 5), (3, 5)],
    3: [(4, 0)],
    4: [(1, 1), (2, 3), (3, 2), (4, 5)],
}


def test_trailing_average_and_lookup(spark):
    tx = month_series(spark, SERIES)
    trail = history.trailing_flow_average(tx, VOCAB).orderBy("user_id", "month_year").collect()
    by_user: dict[int, list] = {}
    for r in trail:
        by_user.setdefault(r["user_id"], []).append(r["prev_monthly_in_flow_avg"])
    assert by_user[1] == [None, 10, 15, 20, 25, 30, 40]
    assert by_user[2] == [None, 5, 5]
    assert by_user[3] == [None]
    assert by_user[4] == [None, 1, 2, 2]
    lookup = {r["user_id"]: r["prev_monthly_in_flow_avg"]
              for r in history.history_lookup(tx, VOCAB).collect()}
    assert lookup == {1: 40, 2: 5, 3: 0, 4: 2.75}


def test_series_statistics(spark):
    monthly = flows.monthly_flow_totals(month_series(spark, SERIES), VOCAB)
    stats = {r["user_id"]: r for r in series.user_series_statistics(monthly).collect()}
    assert close(stats[1]["inflow_autocorr_lag1"], 1) and close(stats[1]["inflow_autocorr_lag2"], 1)
    assert close(stats[1]["inflow_rel_std"], 0.5)
    assert stats[2]["inflow_autocorr_lag1"] is None and stats[2]["inflow_rel_std"] == 0
    assert stats[3]["inflow_autocorr_lag1"] is None and stats[3]["inflow_rel_std"] is None
    assert close(stats[4]["inflow_autocorr_lag1"], -0.327327, 1e-5)
    assert close(stats[4]["inflow_autocorr_lag2"], 1)
    assert close(stats[4]["inflow_rel_std"], 0.537825, 1e-5)


def test_changing_a_month_keeps_earlier_history(spark):
    base = {1: [(1, 10), (2, 20), (3, 30), (4, 40)]}
    changed = {1: [(1, 10), (2, 20), (3, 999), (4, 40)]}
    a = history.trailing_flow_average(month_series(spark, base), VOCAB).orderBy("month_year")
    b = history.trailing_flow_average(month_series(spark, changed), VOCAB).orderBy("month_year")
    ra, rb = a.collect(), b.collect()
    assert [r[2] for r in ra[:3]] == [r[2] for r in rb[:3]]
    assert ra[3][2] != rb[3][2]


PREDICTION_SCHEMA = ("user_id bigint, is_new_customer boolean, in_flow_sum_pred double, "
                     "in_flow_sum_pred_lo double, in_flow_sum_pred_hi double, "
                     "out_flow_sum_pred double, out_flow_sum_pred_lo double, "
                     "out_flow_sum_pred_hi double, in_flow_sum double, out_flow_sum double")


def prediction_frame(spark, rows):
    """(segment_is_new, target, pred, lo, hi) per customer, the same for both flows."""
    data = [(i, new, p, lo, hi, p, lo, hi, t, t) for i, (new, t, p, lo, hi) in enumerate(rows)]
    return spark.createDataFrame(data, PREDICTION_SCHEMA)


EVAL_ROWS = [(False, 10.0, 12.0, 10.0, 14.0), (False, 20.0, 18.0, 15.0, 20.0),
             (False, 30.0, 33.0, 31.0, 36.0), (False, 40.0, 37.0, 60.0, 30.0),
             (True, 5.0, 7.0, 0.0, 9.0)]


def test_segment_metrics_and_box_stats(spark):
    long = ev.segment_predictions(prediction_frame(spark, EVAL_ROWS))
    m = {(r["flow"], r["segment"]): r for r in ev.segment_metrics(long).collect()}
    ret, new = m[("inflow", "returning")], m[("inflow", "new")]
    assert close(ret["rmse"], 2.549510, 1e-6) and close(ret["r2"], 0.948)
    assert ret["mae"] == 2.5 and ret["bound_coverage"] == 0.5 and ret["n_scored"] == 4
    assert new["rmse"] == 2 and new["r2"] is None and new["mae"] == 2
    assert new["bound_coverage"] == 1
    box = {(r["flow"], r["segment"]): r for r in ev.bound_size_box_stats(long).collect()}
    b = box[("outflow", "returning")]
    assert (b["q1"], b["median"], b["q3"]) == (-4.5, 4.5, 5.0)
    assert (b["whisker_lo"], b["whisker_hi"]) == (-4.5, 5.0)
    assert list(b["outliers"]) == [-30.0] and b["n_outliers"] == 1
    n = box[("inflow", "new")]
    assert (n["q1"], n["median"], n["q3"], n["whisker_lo"], n["whisker_hi"]) == (9, 9, 9, 9, 9)
    assert list(n["outliers"]) == []


def test_empty_segment_gives_no_row(spark):
    long = ev.segment_predictions(prediction_frame(spark, EVAL_ROWS[:4]))
    segments = {r["segment"] for r in ev.segment_metrics(long).collect()}
    assert segments == {"returning"}


def test_r2_of_constant_target(spark):
    rows = [(False, 3.0, 3.0, 0.0, 9.0), (False, 3.0, 3.0, 0.0, 9.0)]
    long = ev.segment_predictions(prediction_frame(spark, rows))
    assert ev.segment_metrics(long).first()["r2"] == 1.0
    rows = [(False, 3.0, 4.0, 0.0, 9.0), (False, 3.0, 3.0, 0.0, 9.0)]
    long = ev.segment_predictions(prediction_frame(spark, rows))
    assert ev.segment_metrics(long).first()["r2"] == 0.0


PRUNE_GROUPS = [("b", 1, ["b", "a"]), ("c", 2, ["c", "b"])]


@pytest.mark.parametrize("scores,dropped", [
    ({"a": 0.3, "b": 0.5, "c": 0.6}, {"a", "b"}),
    ({"a": 0.6, "b": 0.5, "c": 0.4}, {"b"}),
    ({"a": 0.5, "b": 0.5, "c": 0.5}, {"a", "b"}),
])
def test_greedy_pruning(scores, dropped):
    assert {c for c, _ in greedy_prune(PRUNE_GROUPS, scores)} == dropped


def test_pruning_with_undefined_scores_keeps_first():
    assert greedy_prune([("b", 1, ["b", "a"])], {"a": None, "b": None}) == [("a", "b")]


def test_month_labels(spark):
    tx = tx_frame(spark, [(1, "DEP", None, 1, dt.date(2016, 7, 31)),
                          (1, "DEP", None, 1, None)])
    rows = flows.month_labels(tx).collect()
    assert [(r["label_dash"], r["label_compact"]) for r in rows] == [("2016-07", "201607")]


def test_direction_lookup_is_exact(spark):
    tx = tx_frame(spark, [(1, "CARD", None, 1), (1, "card", None, 1), (1, "CARD ", None, 1),
                          (1, None, None, 1)])
    dirs = [r["direction"] for r in flows.tag_direction(tx, VOCAB).orderBy("row_idx").collect()]
    assert dirs == ["Out", None, None, None]


def test_null_amount_flows(spark):
    tx = tx_frame(spark, [(1, "DEP", None, None), (1, "CARD", None, None)])
    rows = flows.split_flows(tx, VOCAB).orderBy("row_idx").collect()
    assert (rows[0]["in_flow"], rows[0]["out_flow"]) == (None, Decimal("0.00"))
    assert (rows[1]["in_flow"], rows[1]["out_flow"]) == (Decimal("0.00"), None)
    totals = flows.user_flow_totals(tx, VOCAB).first()
    assert (totals["in_flow_sum"], totals["out_flow_sum"]) == (0.0, 0.0)


def test_results_ignore_partitioning(spark):
    tx = tx_frame(spark, FEATURE_ROWS * 3)
    a = sorted(map(tuple, features.activity_features(tx, VOCAB).collect()))
    b = sorted(map(tuple, features.activity_features(tx.repartition(7), VOCAB).collect()))
    assert a == b
