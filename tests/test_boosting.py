"""Quantile trees against a search over all splits, and the jobs that learn with them."""

from __future__ import annotations

import datetime as dt
import pathlib
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import boosting
from ledgerlens.plans import learned
from ledgerlens.sources import tables
from ledgerlens.sources.bundle import BundleError
from ledgerlens.sources.vocab import load_vocabulary

JULY = dt.date(2016, 7, 1)
SMALL = boosting.Settings(trees=2, depth=2, rate=0.5)
ROWS = "features array<double>, month_year date, y double"


def pinball(y, q, level):
    return float(np.mean(np.where(y >= q, level, level - 1) * (y - q)))


def test_first_split_is_the_best_of_all(spark, scratch):
    """Made-up rows: y depends on the second feature only, with a jump at 3 and where it is missing."""
    rng = np.random.default_rng(4)
    values = rng.integers(0, 8, (400, 3)).astype(float)
    y = np.where(values[:, 1] > 3, 50.0, 5.0) + rng.random(400)
    rows = [([a, None if i % 10 == 0 else b, c], dt.date(2016, 1, 1), float(200.0 if i % 10 == 0 else t))
            for i, ((a, b, c), t) in enumerate(zip(values.tolist(), y))]
    goal = boosting.Goal("y", 0.5, JULY, boosting.Settings(trees=1, depth=2, rate=1.0))
    late = [([0.0, 0.0, 0.0], JULY, 1e9)] * 300  # not to be learned from
    model, = boosting.fit_quantiles(spark.createDataFrame(rows + late, ROWS), [goal], f"{scratch}/bins")
    assert model.features[0, 0] == 1
    found = boosting.from_log(model.estimate(np.array([[0, 1, 0], [0, 3, 9], [0, 4, 0], [0, np.nan, 0]], float)))
    assert np.allclose(found, [5.5, 5.5, 50.5, 200], rtol=0.05)


def test_split_search_equals_brute_force():
    rng = np.random.default_rng(2)
    bins, residual = rng.integers(0, boosting.BINS, (300, 4)), rng.normal(size=300)
    residual[bins[:, 2] > 11] += 1
    counts = np.zeros((1, 4, boosting.BINS, 3), int)
    for row, r in zip(bins, residual):
        counts[0, range(4), row, 2 if r < 0 else 0] += 1
    slope = np.where(residual < 0, 0.3 - 1, 0.3)
    gains = {(f, b): slope[left].sum() ** 2 / left.sum() + slope[~left].sum() ** 2 / (~left).sum()
             for f in range(4) for b in range(boosting.BINS)
             for left in [bins[:, f] <= b] if min(left.sum(), (~left).sum()) >= 20}
    feature, cut = boosting.best_splits(counts, 0.3, 20)
    assert (feature[0], cut[0]) == max(gains, key=gains.get)


def test_estimates_come_close_to_the_true_quantiles(spark, scratch):
    """A fifth of the made-up targets is zero, so the others' quantiles lie at (level - 0.2) / 0.8."""
    rng = np.random.default_rng(8)
    x = rng.random(3000)
    y = np.where(rng.random(3000) < 0.2, 0, np.exp(4 + 4 * x + rng.normal(size=3000)))
    rows = spark.createDataFrame([([float(a)], dt.date(2016, 1, 1), float(b)) for a, b in zip(x, y)], ROWS)
    goals = [boosting.Goal("y", level, JULY) for level in (0.05, 0.5, 0.95)]
    models = boosting.fit_quantiles(rows, goals, f"{scratch}/bins")
    logs = np.sign(y) * np.log1p(np.abs(y))
    for goal, model in zip(goals[1:], models[1:]):
        true = 4 + 4 * x + NormalDist().inv_cdf((goal.level - 0.2) / 0.8)
        assert pinball(logs, model.estimate(x[:, None]), goal.level) < 1.02 * pinball(logs, true, goal.level)
    found = boosting.add_estimates(rows, {"e": models}).toPandas()
    assert ((found.e_0 <= found.e_1) & (found.e_1 <= found.e_2)).all()
    assert 0.85 < ((found.e_0 <= found.y) & (found.y <= found.e_2)).mean() < 0.97


def test_no_rows_and_unknown_targets(spark, scratch):
    goals = [boosting.Goal("y", 0.5, JULY, SMALL)]
    empty, = boosting.fit_quantiles(spark.createDataFrame([], ROWS), goals, f"{scratch}/a")
    assert empty.base == 0
    rows = spark.createDataFrame([([1.0], dt.date(2016, 1, 1), None)] * 3, ROWS)
    assert boosting.fit_quantiles(rows, goals, f"{scratch}/b")[0].estimate(np.ones((1, 1))) == 0


def inputs(spark, folder):
    tx = tables.read_transactions(spark, tables.table_path(folder, "bank_transactions"))
    types = tables.read_types(spark, tables.table_path(folder, "transaction_types"))
    return tx, types, tables.read_mcc_groups(spark, tables.table_path(folder, "mcc_groups"))


def test_bundle_scores_alike_and_needs_every_part(spark, sf001, scratch):
    tx, types, groups = inputs(spark, sf001)
    found = learned.train_serve_evaluate(tx, types, groups, JULY, scratch, SMALL)
    bundle = learned.load_trained_bundle(spark, f"{scratch}/bundle")
    again = learned.score_month(tx, bundle, JULY)
    assert found.count() > 100
    assert found.exceptAll(again).count() == again.exceptAll(found).count() == 0
    learned.save_trained_bundle(f"{scratch}/other", types, groups, bundle.history, bundle.models)
    folder = next(p for p in pathlib.Path(f"{scratch}/other").iterdir() if p.name.startswith("parts-"))
    for part in learned.TRAINED_PARTS:
        (folder / part / "_SUCCESS").rename(folder / part / "_hidden")
        with pytest.raises(BundleError, match=part):
            learned.load_trained_bundle(spark, f"{scratch}/other")
        (folder / part / "_hidden").rename(folder / part / "_SUCCESS")
    with pytest.raises(BundleError):
        learned.load_trained_bundle(spark, f"{scratch}/nothing")


def test_forecast_ignores_later_months(spark, sf0001, scratch):
    tx, types, groups = inputs(spark, sf0001)
    vocab = load_vocabulary(types, groups)
    changed = tx.withColumn("amount_internal_currency", F.when(
        F.col("transaction_date") >= "2016-08-01", F.lit(9).cast("decimal(18,2)"))
        .otherwise(F.col("amount_internal_currency"))).where("transaction_date < '2016-08-20' or transaction_date is null")
    one, two = (learned.monthly_flow_forecast(rows, vocab, JULY, f"{scratch}/{i}", SMALL)
                for i, rows in enumerate((tx, changed)))
    assert one.count() > 0 and one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_next_totals(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2016, m, 1), float(m), 0.0) for m in (1, 2, 4, 5)] + [(2, dt.date(2016, 5, 1), 1.0, 1.0)],
        "user_id bigint, month_year date, in_flow_sum double, out_flow_sum double")
    found = learned.with_next_totals(rows, dt.date(2016, 5, 1)).orderBy("user_id", "month_year").collect()
    assert [r.next_in_flow_sum for r in found] == [2.0, 0.0, 5.0, None, None]


def test_tuning_finds_the_planted_best(spark, sf001, scratch):
    tx, types, groups = inputs(spark, sf001)
    useless = boosting.Settings(trees=1, depth=1, rate=0.01)
    found = learned.tune_flow_models(tx, load_vocabulary(types, groups), [dt.date(2016, 5, 1), dt.date(2016, 6, 1)],
                                     scratch, (useless, boosting.Settings(trees=3, depth=3, rate=0.8), useless)).collect()
    assert len(found) == 2 * 3 * 2
    assert {(r.flow, r.candidate) for r in found if r.is_best} == {("inflow", 1), ("outflow", 1)}
