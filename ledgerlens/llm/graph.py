"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import write_once


def nearer(links: DataFrame) -> DataFrame:
    """One step: every node links to the smallest node that it or a neighbour sees."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("_min")).select("a", F.least("a", "_min").alias("_min"))
    larger = (both.where("b > a").join(smallest, "a")
              .select(F.col("b").alias("a"), F.col("_min").alias("b")).distinct())
    lowest = larger.groupBy("a").agg(F.min("b").alias("_min"))
    return (larger.join(lowest, "a").where("b <> _min").select(F.col("b").alias("a"), F.col("_min").alias("b"))
            .union(lowest.select("a", F.col("_min").alias("b"))).distinct())


def are_stars(links: DataFrame) -> bool:
    """Whether every node links to one other at most, and to none that links on."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("_end")).select("_end.*")
    passed = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out + in > 1 and out > 0")
    return passed.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b``; nodes without a link to another
    node are left out, and the smallest node of a component has no row.  Each
    step is written to the shared folder; the driver only learns whether all
    links lead to the smallest node of their component.
    """
    downward = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = write_once(downward.distinct(), "component-links")
    while not are_stars(current):
        current = write_once(nearer(current), "component-links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
