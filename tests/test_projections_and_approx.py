"""Flat feature projections, approximate results within their error, and sampled exports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import _close
from conftest import duck
from ledgerlens import jobs
from ledgerlens.operators import features


@pytest.mark.parametrize("job,array_col,names", [
    ("type_counts", "type_counts", "type_count_names"),
    ("type_shares", "type_shares", "type_share_names"),
    ("mcc_counts", "mcc_counts", "mcc_count_names"),
    ("mcc_shares", "mcc_shares", "mcc_share_names"),
])
def test_flat_projections_match_arrays(spark, sf001, job, array_col, names):
    v = jobs.load_vocabulary(spark, sf001)
    got = getattr(jobs, job)(spark, sf001)
    cols = getattr(v, names)()
    assert got.columns == ["user_id", *cols]
    con = duck(sf001)
    want = {r[0]: r[1] for r in con.sql(
        f"SELECT user_id, {array_col} FROM ({features.ACTIVITY_FEATURES_SQL})").fetchall()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert all(_close(r[c], w) for c, w in zip(cols, want[r["user_id"]])), r["user_id"]


def test_contract_feature_names(spark, sf001):
    v = jobs.load_vocabulary(spark, sf001)
    assert v.type_count_names()[0] == "ttype_SALARY_count"
    assert v.mcc_count_names()[-1] == "mcc_nan_count" and len(v.mcc_count_names()) == 18
    assert len(v.types) == 14


def exact_rank_bounds(values, p):
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    lo = s[max(int(np.floor((p - 0.01) * n)), 0)]
    hi = s[min(int(np.ceil((p + 0.01) * n)), n - 1)]
    return lo, hi


def test_approx_describe_within_rank_error(spark, sf01):
    rel = jobs.flow_relative_std(spark, sf01).where("rel_std IS NOT NULL").collect()
    got = {r["flow"]: r for r in jobs.approx_describe_distribution(spark, sf01).collect()}
    exact = {r["flow"]: r for r in jobs.describe_distribution(spark, sf01).collect()}
    for flow, row in got.items():
        vals = [r["rel_std"] for r in rel if r["flow"] == flow]
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            lo, hi = exact_rank_bounds(vals, p)
            assert lo <= row[name] <= hi
        for name in ("count", "mean", "std", "min", "max"):
            assert _close(row[name], exact[flow][name])


def test_approx_box_stats_within_rank_error(spark, sf01):
    widths = jobs.bound_size(spark, sf01).where("bound_size IS NOT NULL").collect()
    for r in jobs.approx_bound_size_box_stats(spark, sf01).collect():
        vals = [w["bound_size"] for w in widths
                if (w["flow"], w["segment"]) == (r["flow"], r["segment"])]
        assert r["n"] == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = exact_rank_bounds(vals, p)
            assert lo <= r[name] <= hi


def test_approx_distinct_within_error(spark, sf01):
    approx = {r["column"]: r["approx_distinct"]
              for r in jobs.approx_distinct_counts(spark, sf01).collect()}
    exact = {r["column"]: r["n_distinct"] for r in jobs.profile_table(spark, sf01).collect()}
    for col, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[col] - n) <= allowed, (col, approx[col], n)


def test_sample_month_extract_is_complete_per_user(spark, sf001):
    extract = jobs.sample_month_extract(spark, sf001)
    rows = extract.collect()
    users = {r["user_id"] for r in rows}
    assert 0 < len(users) <= 200
    dates = [r["transaction_date"] for r in rows]
    assert dates == sorted(dates)
    assert all(dt.date(2016, 7, 1) <= d < dt.date(2016, 8, 1) for d in dates)
    tx = jobs.transactions(spark, sf001)
    july = tx.where((F.col("transaction_date") >= F.lit(dt.date(2016, 7, 1)))
                    & (F.col("transaction_date") < F.lit(dt.date(2016, 8, 1)))
                    & F.col("user_id").isin(list(users)))
    assert july.count() == len(rows)
    again = {r["user_id"] for r in jobs.sample_month_extract(spark, sf001).collect()}
    assert again == users


def test_user_trajectories_sample_fifty_users(spark, sf001):
    traj = jobs.user_trajectories(spark, sf001)
    users = traj.select("user_id").distinct().count()
    assert users == min(50, jobs.distinct_users(spark, sf001).count())
    labels = {r["month_label"] for r in traj.collect()}
    assert all(len(x) == 6 and x.isdigit() for x in labels)
