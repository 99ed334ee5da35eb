"""Properties: exact quantiles against numpy, correlations against pandas, plan shapes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens import jobs
from ledgerlens.functions import stats
from ledgerlens.operators.selection import correlation_matrix


def numpy_quantile(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q, method="linear"))


def test_band_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    # A hot group with many repeated values, a skewed group, and a tiny group.
    rows += [("hot", float(v)) for v in rng.integers(0, 5, 30000)]
    rows += [("skew", float(v)) for v in rng.lognormal(0, 2, 20000)]
    rows += [("tiny", 1.0), ("tiny", 2.0), ("tiny", 3.0), ("tiny", 10.0)]
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["prob"]): r["quantile"]
           for r in stats.exact_quantiles(df, ["g"], "v", (0.0, 0.25, 0.5, 0.75, 1.0)).collect()}
    for g in ("hot", "skew", "tiny", "nulls"):
        vals = [v for k, v in rows if k == g and v is not None]
        for q in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(g, q)] == pytest.approx(numpy_quantile(vals, q), rel=1e-12, abs=1e-12)
    assert got[("tiny", 0.25)] == 1.75 and got[("tiny", 0.75)] == 4.75


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=60))
def test_quantiles_property(spark, values):
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    got = {r["prob"]: r["quantile"]
           for r in stats.exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    for q in (0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(numpy_quantile(values, q), rel=1e-9, abs=1e-9)


def test_describe_handles_empty_and_single_groups(spark):
    df = spark.createDataFrame([("a", None), ("b", 2.0)], "g string, v double")
    out = {r["g"]: r for r in stats.describe(df, ["g"], "v").collect()}
    assert out["a"]["count"] == 0 and out["a"]["mean"] is None and out["a"]["p50"] is None
    assert out["b"]["count"] == 1 and out["b"]["std"] is None and out["b"]["p25"] == 2.0


def test_correlation_matrix_matches_pandas(spark):
    rng = np.random.default_rng(5)
    n = 500
    a = rng.normal(size=n)
    frame = pd.DataFrame({
        "a": a, "b": 3 * a + rng.normal(size=n) * 0.1, "c": rng.normal(size=n) * 1e6 + 1e9,
        "const": np.full(n, 7.0), "flag": rng.integers(0, 2, n).astype(bool),
    })
    frame.loc[rng.choice(n, 80, replace=False), "b"] = np.nan
    frame.loc[rng.choice(n, 40, replace=False), "c"] = np.nan
    sdf = spark.createDataFrame(frame.astype({"flag": bool})).repartition(4)
    cols = ["a", "b", "c", "const", "flag"]
    got = correlation_matrix(sdf, cols).collect()
    ref = frame.astype({"flag": float}).corr(min_periods=2)
    assert len(got) == len(cols) ** 2
    for r in got:
        want = ref.loc[r["col_a"], r["col_b"]]
        if pd.isna(want):
            assert r["corr"] is None, (r["col_a"], r["col_b"])
        else:
            assert r["corr"] == pytest.approx(want, abs=1e-9)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_features_use_code_generated_hash_aggregates(spark, sf001):
    df = jobs.activity_features(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan
    # The raw rows reach the main aggregate's shuffle only after a partial aggregate.
    main = [line for line in plan.splitlines() if "partial_count" in line and "_type_pos" in line]
    assert main


def test_metrics_run_without_python(spark, sf001):
    plan = plan_text(jobs.segment_metrics(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_batch_month_filter_reaches_scan(spark, sf001):
    plan = plan_text(jobs.serving_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.monthly_flow_totals(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "booking_text" not in scan and "row_idx" not in scan


def test_values_meet_quantile_bands_where_they_are(spark):
    values = spark.range(1000).selectExpr("id % 2 AS g", "CAST(id AS double) AS v")
    bands = stats._computed_once(stats._band_bounds(values, ["g"], "v", (0.5,), stats.BAND_HALF_WIDTH))
    plan = values.join(bands, "g")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
