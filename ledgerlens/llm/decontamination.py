"""Finds passages of benchmark items in documents.

A document is compared with an item in windows as long as the item.  A window
that is similar enough shares most runs of five words with the item, and these
put the item's first word at or around the window's start; only such windows are
tried.  Each gets a SimHash fingerprint.  Fingerprints are cut into blocks; the
items' blocks are listed with every value that differs in up to two bits, so an
equality join on blocks finds every pair of fingerprints within the radius.  The
exact similarity, with each run of words weighted by how often it occurs, decides.

Only texts that have such windows take part in a join; all others stay where they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import let, plain_words, read_table, write_once

SHINGLE = 5  # words
MIN_SIMILARITY = 0.8

BITS = 64
BLOCK_BITS = 8
BLOCKS = BITS // BLOCK_BITS
BLOCK_ERRORS = 2
# Some block of two fingerprints this far apart differs in BLOCK_ERRORS bits at most.
# At a similarity of 0.8 they differ in 10 bits on average, with a deviation of 3.
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1

# Items' runs of words up to this number are sent to all executors, 16 bytes each.
BROADCAST_RUNS = 2_000_000
# So are the ids of documents that a join picks out, up to this number.
BROADCAST_IDS = 2_000_000


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order."""
    return F.when(F.size(words) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)),
        lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE)))))


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is the one that most hashes have."""

    def bit(place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        value = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
        return F.when(2 * ones > F.size(hashes), value).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit),
                       F.lit(0).cast("bigint"), lambda whole, one: whole.bitwiseOR(one))


def blocks(value: Column) -> Column:
    """The blocks of a fingerprint with their number."""
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftright(value, i * BLOCK_BITS)
                              .bitwiseAND(F.lit(2 ** BLOCK_BITS - 1)).alias("value"))
                     for i in range(BLOCKS)])


def near_values() -> list[int]:
    """Masks that change up to BLOCK_ERRORS bits of a block."""
    return [sum(1 << i for i in places) for n in range(BLOCK_ERRORS + 1)
            for places in combinations(range(BLOCK_BITS), n)]


def similarity(a: Column, b: Column) -> Column:
    """Shared over all runs of words, each as often as it occurs."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def window_starts(hits: Column, n_runs: Column, last: Column) -> Column:
    """Where the windows begin that can be similar enough to an item of ``n_runs`` runs.

    ``hits`` are the document's runs that items of this length hold: ``place``, and
    ``start``, where the run puts the item's first word.  A window needs
    ``MIN_SIMILARITY`` of the item's runs.  One that begins before all starts of its
    runs can move right, and one that begins after them left, and lose none of them;
    so the best window begins at a start or between two.  Only windows that the
    document's end cuts, after its ``last`` run, can be better further right.
    """
    needed = F.greatest(F.floor(n_runs * MIN_SIMILARITY), F.lit(1)).cast("int")
    places = F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["place"])))

    def full_enough(at: Column) -> Column:
        groups = F.filter(F.transform(at, lambda first, i: F.struct(
            (F.get(at, i + needed - 1) - n_runs + 1).alias("low"), first.alias("high"))),
            lambda g: g["low"] <= g["high"])
        return F.array_distinct(F.flatten(F.transform(
            groups, lambda g: F.sequence(F.greatest(g["low"], F.lit(0)), g["high"]))))

    def between(start: Column) -> Column:
        inside = lambda h: (h["place"] >= start) & (h["place"] < start + n_runs)
        return (F.exists(hits, lambda h: inside(h) & (h["start"] <= start))
                & ((start == 0) | (start + n_runs - 1 > last)
                   | F.exists(hits, lambda h: inside(h) & (h["start"] >= start))))

    return F.filter(let(places, full_enough), between)


def id_table(rows: DataFrame) -> DataFrame:
    """The different ``doc_id`` of ``rows``, computed once; sent to all executors if they are few.

    Then the texts that are joined with them need no shuffle.
    """
    ids = write_once(rows.select("doc_id").distinct(), "passage-ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def first_near_block(difference: Column) -> Column:
    """The first block in which two fingerprints differ in ``BLOCK_ERRORS`` bits at most."""
    return F.get(F.filter(blocks(difference), lambda b: F.bit_count(b["value"]) <= BLOCK_ERRORS), F.lit(0))["block"]


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a passage like an item: ``doc_id``, ``item_id``,
    ``first_word`` (of the most similar window, from 0) and ``similarity``.

    Texts are compared by their words in lower case.  A null or empty text, and
    one of fewer than five words, matches nothing.  Rows that share a ``doc_id``
    count as one document.
    """
    known = (plain_words(items, "item_id").where(F.size("words") >= SHINGLE)
             .select("item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("runs"))
             .withColumn("item_print", fingerprint(F.col("runs"))))
    runs = known.select("n_words", F.posexplode("runs").alias("at", "run")).distinct()
    if runs.count() <= BROADCAST_RUNS:
        runs = F.broadcast(runs)

    starts = (plain_words(docs).select("doc_id", (F.size("words") - SHINGLE).alias("last"),
                           F.posexplode(shingles(F.col("words"))).alias("place", "run"))
              .join(runs, "run")
              .groupBy("doc_id", "n_words")
              .agg(F.collect_list(F.struct("place", (F.col("place") - F.col("at")).alias("start"))).alias("hits"),
                   F.min("last").alias("last"))
              .select("doc_id", "n_words", F.explode(
                  window_starts(F.col("hits"), F.col("n_words") - (SHINGLE - 1), F.col("last"))).alias("start"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "start")).alias("starts")))
    starts = write_once(starts, "passage-windows")
    windows = (plain_words(docs.join(id_table(starts), "doc_id", "left_semi")).join(starts, "doc_id")
               .select("doc_id", "words", F.explode("starts").alias("window"))
               .select("doc_id", "window.*", shingles(F.slice("words", F.col("window.start") + 1,
                                                              F.col("window.n_words"))).alias("found"))
               .where("found is not null")
               .withColumn("found_print", fingerprint(F.col("found"))))

    masks = F.array(*[F.lit(m) for m in near_values()])
    listed = (known.select("*", F.explode(blocks(F.col("item_print"))).alias("part"))
              .select("item_id", "n_words", "runs", "item_print", "part.block",
                      F.explode(F.transform(masks, lambda m: F.col("part.value").bitwiseXOR(m))).alias("value")))
    return (windows.select("*", F.explode(blocks(F.col("found_print"))).alias("part"))
            .select("doc_id", "n_words", "start", "found", "found_print", "part.*")
            .join(listed, ["n_words", "block", "value"])
            .withColumn("difference", F.col("found_print").bitwiseXOR(F.col("item_print")))
            .where((F.bit_count("difference") <= RADIUS) & (F.col("block") == first_near_block(F.col("difference"))))
            .withColumn("similarity", similarity(F.col("found"), F.col("runs")))
            .where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).cast("bigint").alias("first_word"),
                 F.max("similarity").alias("similarity")))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item."""
    return docs.join(id_table(find_passages(docs, items)), "doc_id", "left_anti").select(*docs.columns)
