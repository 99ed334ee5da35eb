"""Correlation pruning, the training table, the report and histograms against brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from compare import _close
from ledgerlens import jobs
from ledgerlens.operators import evaluation as ev
from ledgerlens.plans import panel


@pytest.fixture(scope="module")
def pandas_matrix(spark, sf001):
    v = jobs.load_vocabulary(spark, sf001)
    flat = panel.flat_panel(jobs.join_training_panel(spark, sf001), v).toPandas()
    cols = panel.panel_value_columns(v)
    return v, cols, flat[cols].astype(float).corr(min_periods=2)


def test_panel_correlations_match_pandas(spark, sf001, pandas_matrix):
    _, cols, ref = pandas_matrix
    got = jobs.correlation_matrix(spark, sf001).collect()
    assert len(got) == len(cols) ** 2
    for r in got:
        want = ref.loc[r["col_a"], r["col_b"]]
        assert cols[r["pos_a"]] == r["col_a"] and cols[r["pos_b"]] == r["col_b"]
        if pd.isna(want):
            assert r["corr"] is None
        else:
            assert r["corr"] == pytest.approx(want, abs=1e-9)
    tri = jobs.correlation_triangle(spark, sf001).collect()
    assert len(tri) == len(cols) * (len(cols) - 1) // 2
    assert all(r["pos_a"] > r["pos_b"] for r in tri)


def brute_force_pruning(cols, ref, threshold=0.90):
    cand = [c for c in cols if c not in ("in_flow_sum", "out_flow_sum")]
    groups = []
    for a in cand:
        pa = cols.index(a)
        partners = [b for b in cand if cols.index(b) < pa and not pd.isna(ref.loc[a, b])
                    and abs(ref.loc[a, b]) > threshold]
        if partners:
            groups.append((a, [a] + partners))
    scores = {c: (None if pd.isna(ref.loc[c, "out_flow_sum"]) else abs(ref.loc[c, "out_flow_sum"]))
              for c in cand}
    dropped = {}
    for a, members in groups:
        rest = [m for m in members if m not in dropped]
        if not rest:
            continue
        keep, best = rest[0], None
        for m in rest:
            if scores[m] is not None and (best is None or scores[m] > best):
                keep, best = m, scores[m]
        for m in rest:
            if m != keep:
                dropped[m] = a
    return groups, scores, dropped


def test_groups_scores_and_pruning_match_brute_force(spark, sf001, pandas_matrix):
    _, cols, ref = pandas_matrix
    groups, scores, dropped = brute_force_pruning(cols, ref)
    got_groups = {r["col_a"]: list(r["members"]) for r in jobs.correlated_groups(spark, sf001).collect()}
    assert got_groups == dict(groups)
    got_scores = {r["col"]: r["score"] for r in jobs.target_correlation(spark, sf001).collect()}
    assert set(got_scores) == set(scores)
    for c, s in scores.items():
        assert _close(got_scores[c], s, rel=1e-9, abs_=1e-9)
    got_dropped = {r["col"]: r["dropped_by"] for r in jobs.prune_correlated(spark, sf001).collect()}
    assert got_dropped == dropped


def test_training_table_drops_pruned_columns(spark, sf001, pandas_matrix):
    _, cols, ref = pandas_matrix
    _, _, dropped = brute_force_pruning(cols, ref)
    table = jobs.training_table(spark, sf001)
    assert table.columns == ["user_id", "month_year"] + [c for c in cols if c not in dropped]
    assert table.count() == jobs.join_training_panel(spark, sf001).count()


def test_evaluation_report_equals_its_parts(spark, sf001):
    long = jobs.segment_predictions(spark, sf001)
    metrics = {(r["flow"], r["segment"]): r for r in ev.segment_metrics(long).collect()}
    box = {(r["flow"], r["segment"]): r for r in ev.bound_size_box_stats(long).collect()}
    report = jobs.evaluation_report(spark, sf001).collect()
    assert {(r["flow"], r["segment"]) for r in report} == set(metrics)
    for r in report:
        k = (r["flow"], r["segment"])
        for c in ("n_scored", "rmse", "r2", "mae", "bound_coverage"):
            assert _close(r[c], metrics[k][c])
        for c in ("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"):
            assert _close(r[c], box[k][c])


def test_histograms_cover_every_value(spark, sf001):
    hist = jobs.amount_histogram(spark, sf001).collect()
    info = {r["column"]: r["non_null"] for r in jobs.column_info(spark, sf001).collect()}
    by_col: dict[str, list] = {}
    for r in hist:
        by_col.setdefault(r["column"], []).append(r)
    assert set(by_col) == {"row_idx", "user_id", "mcc_group", "amount_internal_currency"}
    for col, bins in by_col.items():
        assert sum(b["count"] for b in bins) == info[col]
        bins.sort(key=lambda b: b["bin"])
        assert len(bins) == 20
        assert all(math.isclose(a["bin_hi"], b["bin_lo"], rel_tol=1e-12, abs_tol=1e-9)
                   for a, b in zip(bins, bins[1:]))


def test_predicted_vs_actual_grid_matches_numpy(spark, sf001):
    import numpy as np

    pts = jobs.predicted_vs_actual(spark, sf001).collect()
    grid = jobs.predicted_vs_actual_grid(spark, sf001).collect()
    for key in {(p["flow"], p["segment"]) for p in pts}:
        a = np.array([p["actual"] for p in pts if (p["flow"], p["segment"]) == key])
        b = np.array([p["predicted"] for p in pts if (p["flow"], p["segment"]) == key])
        lo, hi = min(a.min(), b.min()), max(a.max(), b.max())
        want, _, _ = np.histogram2d(a, b, bins=50, range=[[lo, hi], [lo, hi]])
        cells = [g for g in grid if (g["flow"], g["segment"]) == key]
        got = np.zeros((50, 50))
        for g in cells:
            got[g["actual_bin"], g["predicted_bin"]] = g["n"]
        assert got.sum() == len(a)
        # numpy and Spark may place a value sitting exactly on a bin edge differently.
        assert np.abs(got - want).sum() <= 2 * max(1, int(0.01 * len(a)))
