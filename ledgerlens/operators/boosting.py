"""Gradient-boosted trees for quantiles, learned from histograms that Spark adds up.

Each value of a feature is first replaced by the number of its bin, so a row
becomes a few dozen bytes.  Trees then grow level by level.  For every open node,
feature and bin, tasks count the rows and those whose target lies below the
current estimate; these two numbers give the gradient of the quantile loss.  Spark
sums the counts, and the driver, which sees histograms but no rows, picks the
splits.  A last pass over a grown tree sets each leaf to the wanted quantile of the
residuals in it.

Any number of models is fitted in the same passes: several quantiles, targets,
settings, or cuts in time.  Tasks work out the current estimates from the trees
found so far, so no state is kept between passes and a lost executor costs nothing
but its own tasks.

Targets are learned on the scale ``sign(x) ln(1 + |x|)``.  Quantiles survive any
increasing change of scale, and single huge amounts then weigh no more than others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import write_table

BINS = 32  # of a feature; missing values have the first one
EDGE_ROWS = 20_000  # rows whose values say where bins end
RESIDUAL_STEP = 0.02  # to which leaf values are exact
NEAR_ZERO = 0.5  # estimates closer to zero, on the learned scale, are zero


@dataclass(frozen=True)
class Settings:
    """How many trees a model gets, how deep, how much of each counts, and its smallest leaf."""

    trees: int = 10
    depth: int = 4
    rate: float = 0.4
    least_rows: int = 20


@dataclass(frozen=True)
class Goal:
    """One model to fit: the ``level`` quantile of ``target`` on rows of months before ``before``."""

    target: str
    level: float
    before: dt.date
    settings: Settings = Settings()


@dataclass(frozen=True)
class Trees:
    """A fitted model.  Row t of each array is tree t; node k has the children 2k+1 and 2k+2.

    Rows whose ``features[t, k]`` is above ``cuts[t, k]`` go right, all others and
    missing values left.
    """

    base: float
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def leaves(self, rows: np.ndarray, tree: int) -> np.ndarray:
        node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(node) and node[0] < self.features.shape[1]:
            node = 2 * node + 1 + (rows[every, self.features[tree][node]] > self.cuts[tree][node])
        return node - self.features.shape[1]

    def estimate(self, rows: np.ndarray) -> np.ndarray:
        """Estimates on the learned scale."""
        total = np.full(len(rows), self.base)
        for tree in range(len(self.features)):
            total += self.values[tree][self.leaves(rows, tree)]
        return total


def to_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def from_log(values: np.ndarray) -> np.ndarray:
    return np.where(np.abs(values) < NEAR_ZERO, 0.0, np.sign(values) * np.expm1(np.abs(values)))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column of numbers; missing values are NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), width)


def bin_edges(rows: DataFrame, width: int, n_rows: int) -> list[np.ndarray]:
    """For each feature the values at which its bins end, from about ``EDGE_ROWS`` rows.

    The edges only say where a split may lie; the splits themselves see all rows.
    """
    share = EDGE_ROWS / max(n_rows, 1)
    drawn = rows if share >= 1 else rows.where(
        F.pmod(F.xxhash64("features", "month_year"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    values = np.array([[np.nan if x is None else x for x in row.features] for row in drawn.select("features").collect()],
                      np.float64).reshape(-1, width)
    ranks = np.arange(1, BINS - 1) / (BINS - 1)
    known = [column[~np.isnan(column)] for column in values.T]
    return [np.unique(np.quantile(own, ranks, method="lower")) if len(own) else np.zeros(0) for own in known]


def binned(rows: DataFrame, edges: list[np.ndarray], targets: list[str]) -> DataFrame:
    """Bin numbers of the features, one byte each, with the targets and the month as a day number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("features"), len(edges))
            bins = np.zeros(values.shape, np.uint8)
            for i, ends in enumerate(edges):
                bins[:, i] = np.where(np.isnan(values[:, i]), 0, 1 + np.searchsorted(ends, values[:, i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in bins], pa.binary()), batch.column("targets"), batch.column("day")],
                ["bins", "targets", "day"])

    return (rows.select("features", F.array(*[to_log(F.col(t)) for t in targets]).alias("targets"),
                        F.unix_date("month_year").alias("day"))
            .mapInArrow(run, "bins binary, targets array<double>, day int"))


def day_number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


@dataclass(frozen=True)
class Fit:
    """A goal with the trees found for it and the one that grows."""

    goal: Goal
    found: Trees
    grown: Trees

    def grow(self, features: np.ndarray, cuts: np.ndarray) -> Fit:
        """One level more."""
        tree = Trees(0.0, np.append(self.grown.features[0], features)[None],
                     np.append(self.grown.cuts[0], cuts)[None], self.grown.values)
        return Fit(self.goal, self.found, tree)

    def finish(self, values: np.ndarray) -> Fit:
        """Adds the grown tree with these leaf values; without splits it moves the base."""
        found, tree = self.found, self.grown
        if tree.features.shape[1] == 0:
            return Fit(self.goal, Trees(float(values[0]), found.features, found.cuts, found.values), tree)
        values = values * self.goal.settings.rate
        return Fit(self.goal, Trees(found.base, np.concatenate([found.features, tree.features]),
                                    np.concatenate([found.cuts, tree.cuts]),
                                    np.concatenate([found.values, values[None]])), empty_trees(0, 1))


def empty_trees(depth: int, trees: int = 0) -> Trees:
    nodes = 2 ** depth - 1
    return Trees(0.0, np.zeros((trees, nodes), np.int64), np.zeros((trees, nodes)), np.zeros((trees, nodes + 1)))


def residuals(batches: Iterable[pa.RecordBatch], width: int, targets: list[str], fits: list[Fit]
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch and fit: its place, the bins, the open node and the residual of the rows it learns from."""
    for batch in batches:
        bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(-1, width)
        wanted, days = matrix(batch.column("targets"), len(targets)), batch.column("day").to_numpy()
        for k, fit in enumerate(fits):
            target = wanted[:, targets.index(fit.goal.target)]
            used = (days < day_number(fit.goal.before)) & ~np.isnan(target)
            own = bins[used]
            yield k, own, fit.grown.leaves(own, 0), target[used] - fit.found.estimate(own)


def count_by_bin(rows: DataFrame, width: int, targets: list[str], fits: list[Fit]) -> list[np.ndarray]:
    """For each fit the rows above the estimate, at it and below it, by open node, feature and bin."""
    shapes = [(fit.grown.features.shape[1] + 1, width, BINS, 3) for fit in fits]
    starts = np.cumsum([0, *map(np.prod, shapes)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(starts[-1], np.int64)
        for k, bins, node, residual in residuals(batches, width, targets, fits):
            side = (residual <= RESIDUAL_STEP).astype(np.int64) + (residual < -RESIDUAL_STEP)
            # Added up in place: a row has hundreds of cells in every pass.
            cells = np.multiply(bins, 3, dtype=np.int64)
            cells += np.arange(width) * (BINS * 3)
            cells += (node * (width * BINS * 3) + side)[:, None]
            counts[starts[k]:starts[k + 1]] += np.bincount(cells.ravel(), minlength=starts[k + 1] - starts[k])
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["cell", "n"])

    found = rows.mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(starts[-1], np.int64)
    counts[found["cell"]] = found["n"]
    return [own.reshape(shape) for own, shape in zip(np.split(counts, starts[1:-1]), shapes)]


def best_splits(counts: np.ndarray, level: float, least_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and the last bin of the left side that lower the loss most.

    ``counts`` holds rows above, at and below the estimate, by node, feature and
    bin.  Many targets can equal the estimate, zero above all.  The loss has no
    slope there, only a range of them; each such row gets the slope with which all
    rows together are in balance, or the nearest to it.  Where no split leaves
    ``least_rows`` on both sides, all rows go left.
    """
    rows = counts.sum(3)
    _, at, below = counts[:, 0].sum((0, 1))
    part = np.clip((level * (rows[:, 0].sum()) - below) / max(at, 1), 0, 1)
    slope = level * rows - counts[..., 2] - part * counts[..., 1]
    left_rows, left = rows.cumsum(2), slope.cumsum(2)
    right_rows, right = left_rows[..., -1:] - left_rows, left[..., -1:] - left
    gain = left ** 2 / np.maximum(left_rows, 1) + right ** 2 / np.maximum(right_rows, 1)
    gain[np.minimum(left_rows, right_rows) < max(least_rows, 1)] = -1
    gain = gain.reshape(len(counts), -1)
    best = gain.argmax(1)
    return best // BINS, np.where(gain.max(1) < 0, BINS, best % BINS)


def leaf_quantiles(rows: DataFrame, width: int, targets: list[str], fits: list[Fit]) -> list[np.ndarray]:
    """The wanted quantile of the residuals in each leaf of the grown trees."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, _, leaf, residual in residuals(batches, width, targets, fits):
            steps = np.rint(residual / RESIDUAL_STEP).astype(np.int64)
            pairs, counts = np.unique(np.stack([leaf, steps]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), k)), *map(pa.array, pairs), pa.array(counts)],
                                             ["fit", "leaf", "step", "n"])

    # As many steps as the scale has, at most: a few thousand for each leaf.
    found = (rows.mapInArrow(run, "fit bigint, leaf bigint, step bigint, n bigint")
             .groupBy("fit", "leaf", "step").agg(F.sum("n").alias("n")).toPandas().sort_values(["fit", "leaf", "step"]))
    out = [np.zeros(fit.grown.features.shape[1] + 1) for fit in fits]
    for (k, leaf), own in found.groupby(["fit", "leaf"]):
        reached = own["n"].cumsum() >= fits[k].goal.level * own["n"].sum()
        out[k][leaf] = own["step"][reached].iloc[0] * RESIDUAL_STEP
    return out


def fit_quantiles(rows: DataFrame, goals: list[Goal], folder: str) -> list[Trees]:
    """Fits all goals side by side.

    ``rows`` has ``features`` (an array of numbers, null where unknown),
    ``month_year`` and the goals' targets.  Rows with a null target are left out.
    The rows' bins are written to ``folder`` once and read in every pass.  A goal
    without any row gives zero everywhere.
    """
    last = max(goal.before for goal in goals)
    known = rows.where(F.col("month_year") < F.lit(last))
    n_rows, width = known.select(F.count(F.lit(1)), F.coalesce(F.max(F.size("features")), F.lit(1))).first()
    targets = sorted({goal.target for goal in goals})
    edges = bin_edges(known, width, n_rows)
    write_table(binned(known, edges, targets), folder)
    table = rows.sparkSession.read.parquet(folder)
    fits = [Fit(goal, empty_trees(goal.settings.depth), empty_trees(0, 1)) for goal in goals]
    fits = [fit.finish(values) for fit, values in zip(fits, leaf_quantiles(table, width, targets, fits))]
    for tree in range(max(goal.settings.trees for goal in goals)):
        for level in range(max(goal.settings.depth for goal in goals)):
            open_fits = [k for k, goal in enumerate(goals) if tree < goal.settings.trees and level < goal.settings.depth]
            if not open_fits:
                continue
            counts = count_by_bin(table, width, targets, [fits[k] for k in open_fits])
            for k, own in zip(open_fits, counts):
                fits[k] = fits[k].grow(*best_splits(own, goals[k].level, goals[k].settings.least_rows))
        grown = [k for k, goal in enumerate(goals) if tree < goal.settings.trees]
        for k, values in zip(grown, leaf_quantiles(table, width, targets, [fits[k] for k in grown])):
            fits[k] = fits[k].finish(values)
    return [with_values(fit.found, edges) for fit in fits]


def with_values(model: Trees, edges: list[np.ndarray]) -> Trees:
    """The model with values of the features in place of bin numbers."""
    limits = np.full((max(len(edges), 1), BINS + 1), np.inf)
    limits[:, 0] = -np.inf  # only missing values go left
    for i, ends in enumerate(edges):
        limits[i, 1:len(ends) + 1] = ends
    return Trees(model.base, model.features, limits[model.features, model.cuts.astype(np.int64)], model.values)


def quantile_losses(rows: DataFrame, goals: list[Goal], models: list[Trees]) -> list[tuple[int, float]]:
    """For each model the number of rows of the month ``before``, which it has not seen, and its mean loss there."""
    targets = sorted({goal.target for goal in goals})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            values = matrix(features, len(features[0]) if len(features) else 0)
            wanted = matrix(batch.column("targets"), len(targets))
            days = batch.column("day").to_numpy()
            for k, (goal, model) in enumerate(zip(goals, models)):
                target = wanted[:, targets.index(goal.target)]
                own = (days == day_number(goal.before)) & ~np.isnan(target)
                above = target[own] - model.estimate(values[own])
                loss = np.where(above >= 0, goal.level, goal.level - 1) * above
                yield pa.RecordBatch.from_pydict({"model": [k], "n": [int(own.sum())], "loss": [float(loss.sum())]})

    judged = rows.where(F.col("month_year").isin([F.lit(goal.before) for goal in goals])).select(
        "features", F.unix_date("month_year").alias("day"), F.array(*[to_log(F.col(t)) for t in targets]).alias("targets"))
    found = {r.model: r for r in judged.mapInArrow(run, "model bigint, n bigint, loss double").groupBy("model")
             .agg(F.sum("n").alias("n"), F.sum("loss").alias("loss")).collect()}
    return [(found[k].n, found[k].loss / found[k].n) if k in found and found[k].n else (0, float("nan"))
            for k in range(len(goals))]


def add_estimates(rows: DataFrame, models: dict[str, list[Trees]]) -> DataFrame:
    """Adds a column for each name and model, ``<name>_<i>``; models of one name are put in rising order.

    ``rows`` has ``features`` as in fitting.  The models of a name stand for rising
    quantiles, and estimates that cross are swapped.
    """
    names = [f"{name}_{i}" for name, own in models.items() for i in range(len(own))]

    @F.arrow_udf("array<double>")
    def estimate(features: pa.Array) -> pa.Array:
        values = matrix(features, len(features[0]) if len(features) else 0)
        found = np.concatenate([np.sort(np.stack([model.estimate(values) for model in own], axis=1), axis=1)
                                for own in models.values()], axis=1)
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(from_log(found).ravel()))

    found = rows.withColumn("_estimates", estimate("features"))
    return found.withColumns({name: F.col("_estimates")[i] for i, name in enumerate(names)}).drop("_estimates")
