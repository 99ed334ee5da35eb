"""Statistics as Spark expressions and distributed jobs.

* :func:`safe_corr` is Pearson's r over the rows where both sides are
  present, null when fewer than two such rows or a side is constant.
* :func:`exact_quantiles` gives exact linearly interpolated quantiles
  (position ``q * (n - 1)`` from 0) without gathering a group in one task:
  an approximate quantile bounds a narrow band of ranks, the rows below the
  band are only counted, and only the band's distinct values are ranked.
* :func:`describe` is the count, mean, sample standard deviation, extremes
  and quartiles of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

# Relative rank error of the approximate pass; the exact band is a few times
# wider than this, so its size is a small, fixed fraction of the group.
APPROX_ACCURACY = 10000
BAND_HALF_WIDTH = 4.0 / APPROX_ACCURACY
# Bands of groups up to this number are sent to all executors, about 100 bytes each.
BROADCAST_BANDS = 100_000


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; null if undefined."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def _band_bounds(values: DataFrame, groups: list[str], value: str,
                 probs: Sequence[float], half_width: float) -> DataFrame:
    """Per group and probability: the target ranks and a value band around them."""
    lows = [max(p - half_width, 0.0) for p in probs]
    highs = [min(p + half_width, 1.0) for p in probs]
    stats = values.groupBy(*groups).agg(
        F.count(value).alias("_n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.percentile_approx(value, lows + highs, APPROX_ACCURACY).alias("_approx"),
    ).where(F.col("_n") > 0)
    k = len(probs)
    per_prob = F.array(*[
        F.struct(F.lit(i).alias("p_idx"), F.lit(float(p)).alias("prob"),
                 (F.col("_approx")[i] if lows[i] > 0 else F.col("_min")).alias("band_lo"),
                 (F.col("_approx")[k + i] if highs[i] < 1 else F.col("_max")).alias("band_hi"))
        for i, p in enumerate(probs)])
    out = stats.select(*groups, "_n", F.inline(per_prob))
    pos = F.col("prob") * (F.col("_n") - 1)
    return out.withColumns({
        "rank_lo": F.floor(pos).cast("bigint"),
        "rank_hi": F.ceil(pos).cast("bigint"),
        "frac": pos - F.floor(pos),
    })


def _computed_once(bounds: DataFrame) -> DataFrame:
    """The bands, sent to all executors if they are few.

    Values then meet them where they are: dealt out by group, each group would be one task.
    """
    bounds = bounds.checkpoint()
    return F.broadcast(bounds) if bounds.count() <= BROADCAST_BANDS else bounds


def _band_quantiles(values: DataFrame, bounds: DataFrame, groups: list[str],
                    value: str) -> DataFrame:
    v = F.col(value)
    tagged = (values.where(v.isNotNull()).join(bounds, groups)
              .where(v <= F.col("band_hi"))
              .select(*groups, "p_idx", "prob", "rank_lo", "rank_hi", "frac",
                      F.when(v >= F.col("band_lo"), v).alias("_band_value")))
    # One row for everything below the band (null value), one per distinct band value.
    counted = tagged.groupBy(*groups, "p_idx", "prob", "rank_lo", "rank_hi", "frac",
                             "_band_value").agg(F.count(F.lit(1)).alias("_cnt"))
    w = (Window.partitionBy(*groups, "p_idx").orderBy(F.asc_nulls_first("_band_value"))
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_end", F.sum("_cnt").over(w) - 1)
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_cnt") + 1)

    def hit(rank: str) -> Column:
        return (F.col("_band_value").isNotNull() & (F.col("_start") <= F.col(rank))
                & (F.col("_end") >= F.col(rank)))

    got = ranked.groupBy(*groups, "p_idx", "prob", "frac").agg(
        F.max(F.when(hit("rank_lo"), F.col("_band_value"))).alias("_v_lo"),
        F.max(F.when(hit("rank_hi"), F.col("_band_value"))).alias("_v_hi"),
    )
    return got.select(
        *groups, "p_idx", "prob",
        (F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("frac")).alias("quantile"),
        (F.col("_v_lo").isNotNull() & F.col("_v_hi").isNotNull()).alias("_found"))


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group: rows (groups..., p_idx, prob, quantile).

    Null values are skipped; groups without values give no rows.  The value
    column is cast to double.  Work per group is a count of the rows below a
    narrow band plus a sort of the distinct values inside it, so a group
    holding most rows never lands in one task.  If the approximate pass ever
    misses a target rank the band widens to the whole group.
    """
    groups = list(groups)
    if not groups:
        # One group of everything: a constant key keeps the joins keyed.
        key = "_all"
        out = exact_quantiles(values.withColumn(key, F.lit(0)), [key], value, probs)
        return out.drop(key)
    vals = values.select(*groups, F.col(value).cast("double").alias(value))
    ensure_checkpoint_dir(values.sparkSession)
    result = None
    for half_width in (BAND_HALF_WIDTH, 1.0):
        bounds = _computed_once(_band_bounds(vals, groups, value, probs, half_width))
        found = _band_quantiles(vals, bounds, groups, value)
        if half_width >= 1.0:
            result = found if result is None else result.unionByName(found)
            break
        found = found.checkpoint()
        missed = found.where(~F.col("_found")).select(*groups).distinct()
        if missed.limit(1).count() == 0:
            result = found if result is None else result.unionByName(found)
            break
        good = found.join(missed, groups, "left_anti")
        result = good if result is None else result.unionByName(good)
        vals = vals.join(missed, groups, "left_semi")
    return result.drop("_found")


def quantile_columns(quantiles: DataFrame, groups: Sequence[str],
                     names: Sequence[str]) -> DataFrame:
    """One row per group with one column per probability, named ``names``."""
    return quantiles.groupBy(*groups).agg(*[
        F.max(F.when(F.col("p_idx") == i, F.col("quantile"))).alias(n)
        for i, n in enumerate(names)])


def describe(values: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max of the non-null values.

    Every group present in ``values`` gets a row; all but ``count`` are null
    when a group has no non-null value.
    """
    groups = list(groups)
    if not groups:
        key = "_all"
        return describe(values.withColumn(key, F.lit(0)), [key], value).drop(key)
    v = F.col(value).cast("double")
    basic = values.groupBy(*groups).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    q = quantile_columns(exact_quantiles(values, groups, value, (0.25, 0.5, 0.75)),
                         groups, ("p25", "p50", "p75"))
    return basic.join(q, groups, "left").select(
        *groups, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe(values: DataFrame, groups: Sequence[str], value: str,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`describe`, with approximate quartiles from one aggregate pass."""
    groups = list(groups)
    v = F.col(value).cast("double")
    out = values.groupBy(*groups).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select(*groups, "count", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")
