"""Pairwise correlations of panel columns and greedy pruning of correlated ones.

The correlation matrix is computed from null-masked moment matrices: every
task turns its rows into one ``p x p`` block of pairwise counts, sums, sums of
squares, cross products and extremes with a few matrix products, and one
small shuffle adds the blocks up.  The work grows with rows times ``p^2``
arithmetic but only ``p^2`` rows per task cross the network, whatever the
number of input rows.  Values are centred on the column means first, so the
sums stay well conditioned.

Only the ``p x p`` matrix (``p`` is the number of panel columns, fixed by the
vocabulary, not by the data) ever reaches the driver, for the greedy pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import ensure_checkpoint_dir

# Columns beyond this count would make the p x p matrix itself large.
MAX_MATRIX_COLUMNS = 2000
THRESHOLD = 0.90

_MOMENT_SCHEMA = T.StructType([
    T.StructField("pos_a", T.IntegerType()), T.StructField("pos_b", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("qa", T.DoubleType()), T.StructField("qb", T.DoubleType()),
    T.StructField("cab", T.DoubleType()),
    T.StructField("min_a", T.DoubleType()), T.StructField("max_a", T.DoubleType()),
    T.StructField("min_b", T.DoubleType()), T.StructField("max_b", T.DoubleType()),
])


def _moments(p: int):
    def block(batches):
        n = np.zeros((p, p), dtype=np.int64)
        s = np.zeros((p, p))
        q = np.zeros((p, p))
        c = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(np.float64)
            x0 = np.where(m, x, 0.0)
            n += (mf.T @ mf).astype(np.int64)
            s += x0.T @ mf            # [a, b]: sum of a over rows where a and b are present
            q += (x0 * x0).T @ mf
            c += x0.T @ x0
            for b in range(p):
                rows = m[:, b]
                if rows.any():
                    sub = x[rows]
                    with np.errstate(all="ignore"):
                        lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        # Every task reports every pair, so the matrix is complete even when
        # a task holds no rows.
        a_idx, b_idx = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({
            "pos_a": a_idx.ravel().astype(np.int32), "pos_b": b_idx.ravel().astype(np.int32),
            "n": n.ravel(), "sa": s.ravel(), "sb": s.T.ravel(), "qa": q.ravel(),
            "qb": q.T.ravel(), "cab": c.ravel(),
            "min_a": lo.ravel(), "max_a": hi.ravel(), "min_b": lo.T.ravel(), "max_b": hi.T.ravel(),
        })
    return block


def correlation_matrix(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, diagonal included.

    Each pair uses the rows where both are non-null; r is null with fewer
    than two such rows or when either side is constant over them.  Booleans
    count as 1 and 0.  Output: (col_a, col_b, pos_a, pos_b, corr).
    """
    columns = list(columns)
    p = len(columns)
    if p > MAX_MATRIX_COLUMNS:
        raise ValueError(f"{p} columns exceed the correlation limit of {MAX_MATRIX_COLUMNS}")
    # NaN counts as missing, like null.
    as_double = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias(f"c{i}")
                 for i, c in enumerate(columns)]
    # Two passes read the values (means, then moments); a reliable checkpoint
    # computes them once and cuts the lineage back to the raw rows.
    ensure_checkpoint_dir(panel.sparkSession)
    values = panel.select(*as_double).checkpoint(eager=True)
    means_row = values.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(p)]).first()
    shifts = [float(means_row[f"c{i}"]) if means_row[f"c{i}"] is not None else 0.0
              for i in range(p)]
    centred = values.select(*[(F.col(f"c{i}") - F.lit(shifts[i])).alias(f"c{i}")
                              for i in range(p)])
    moments = centred.mapInPandas(_moments(p), _MOMENT_SCHEMA)
    summed = moments.groupBy("pos_a", "pos_b").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"),
        F.sum("qa").alias("qa"), F.sum("qb").alias("qb"), F.sum("cab").alias("cab"),
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"))
    n = F.col("n").cast("double")
    sxx = F.col("qa") - F.col("sa") * F.col("sa") / n
    syy = F.col("qb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("cab") - F.col("sa") * F.col("sb") / n
    defined = ((F.col("n") >= 2) & (F.col("min_a") < F.col("max_a"))
               & (F.col("min_b") < F.col("max_b")) & (sxx > 0) & (syy > 0))
    raw = sxy / F.sqrt(sxx * syy)
    corr = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    corr = F.when((F.col("pos_a") == F.col("pos_b")) & defined, F.lit(1.0)).otherwise(corr)
    names = F.array(*[F.lit(c) for c in columns])
    return summed.select(F.element_at(names, F.col("pos_a") + 1).alias("col_a"),
                         F.element_at(names, F.col("pos_b") + 1).alias("col_b"),
                         "pos_a", "pos_b", corr.alias("corr"))


def correlation_triangle(matrix: DataFrame) -> DataFrame:
    """The strict lower triangle: each unordered pair once, the later column as col_a."""
    return matrix.where(F.col("pos_a") > F.col("pos_b"))


def correlated_groups(matrix: DataFrame, candidates: Sequence[str],
                      threshold: float = THRESHOLD) -> DataFrame:
    """Each candidate with its earlier candidates whose |r| is strictly above ``threshold``.

    Output (col_a, pos_a, members): members is col_a then its partners in
    position order; candidates without partners give no row.
    """
    cand = list(candidates)
    pairs = (correlation_triangle(matrix)
             .where(F.col("col_a").isin(cand) & F.col("col_b").isin(cand))
             .where(F.abs(F.col("corr")) > F.lit(threshold)))
    grouped = pairs.groupBy("col_a", "pos_a").agg(
        F.array_sort(F.collect_list(F.struct("pos_b", "col_b"))).alias("_partners"))
    return grouped.select("col_a", "pos_a", F.concat(
        F.array(F.col("col_a")), F.transform("_partners", lambda s: s["col_b"])).alias("members"))


def target_correlation(matrix: DataFrame, candidates: Sequence[str],
                       target: str = "out_flow_sum") -> DataFrame:
    """(col, pos, score): |r| of each candidate with ``target``; null where undefined."""
    return (matrix.where((F.col("col_b") == target) & F.col("col_a").isin(list(candidates)))
            .select(F.col("col_a").alias("col"), F.col("pos_a").alias("pos"),
                    F.abs(F.col("corr")).alias("score")))


def greedy_prune(groups: list[tuple[str, int, list[str]]],
                 scores: dict[str, float | None]) -> list[tuple[str, str]]:
    """The greedy pass: visit groups by position, keep the best-scored survivor.

    Returns (dropped column, the group's col_a) in drop order.  Members
    already dropped are skipped; ties keep the earlier member; null scores
    never win; if every remaining score is null the first member stays.  A
    column kept in one group can be dropped by a later one.
    """
    dropped: dict[str, str] = {}
    for col_a, _, members in sorted(groups, key=lambda g: g[1]):
        remaining = [m for m in members if m not in dropped]
        if not remaining:
            continue
        keep = remaining[0]
        best = None
        for m in remaining:
            s = scores.get(m)
            if s is None or (isinstance(s, float) and np.isnan(s)):
                continue
            if best is None or s > best:
                best, keep = s, m
        for m in remaining:
            if m != keep:
                dropped[m] = col_a
    return list(dropped.items())


def prune_correlated(matrix: DataFrame, candidates: Sequence[str],
                     threshold: float = THRESHOLD, target: str = "out_flow_sum") -> DataFrame:
    """(col, pos, dropped_by) for every column the greedy pass drops.

    Only the groups and scores (bounded by the number of columns) are
    collected for the sequential pass.
    """
    spark: SparkSession = matrix.sparkSession
    groups = [(r["col_a"], r["pos_a"], list(r["members"]))
              for r in correlated_groups(matrix, candidates, threshold).collect()]
    score_rows = target_correlation(matrix, candidates, target).collect()
    scores = {r["col"]: r["score"] for r in score_rows}
    pos = {r["col"]: r["pos"] for r in score_rows}
    dropped = greedy_prune(groups, scores)
    return spark.createDataFrame([(c, pos[c], by) for c, by in dropped],
                                 "col string, pos int, dropped_by string")
