"""Phrases whose words stand together more often than chance would have it.

Phrases grow by one word a round.  A phrase can only be frequent if both the
phrase without its last word and the one without its first word are, so every
round counts pairs of frequent phrases that overlap in all but one word, starting
with pairs of words.  Within a task, phrases are ranked by how frequent they are.
Pairs of ranked phrases fall into square tiles of a table: a tile with many pairs
is counted by direct address, all others as a sorted list.  Spark adds up the
counts of all tasks, and the frequent pairs are ranked anew for the next round.

Tasks learn which phrases are frequent from two things of fixed size: the ranks
of the most frequent ones, and a bit map of the others' hashes.  A false hit in
the bit map costs a row that is later dropped for its count; it changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.common import read_table, text_slices, write_once

LEAST_COUNT = 100
LONGEST = 5  # words
BEST = 2000
NO_LANGUAGE = "und"

RANKED = 1 << 15  # phrases that get a rank
TILE = 512  # ranks to a side of a tile
DENSE = TILE * TILE // 16  # pairs from which a tile is counted by direct address
MAP_BITS = 26
SLICE = 8_000_000  # bytes of text that are counted at once

WORD, SPACE, PIECE_END = 0, 1, 2
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[[*b" \t"]] = SPACE
BYTE_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = PIECE_END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and whether each one stands in the same piece as the next one."""
    data = np.frombuffer("\n".join(texts.to_pylist()).encode() + b"\n", np.uint8)
    kinds = BYTE_KINDS[data]
    inside = kinds == WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == PIECE_END, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    return words.dictionary_encode(), np.append(pieces[1:] == pieces[:-1], False)[:len(starts)]


def by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    for part in text_slices(batches, limit=SLICE):
        for lang in part.column("lang").unique().to_pylist():
            yield lang, *words_of(part.filter(pc.equal(part.column("lang"), lang)).column("text"))


def word_ids(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word of a language."""
    prefix = lang.encode() + b"\0"
    return np.fromiter((xxh64_intdigest(prefix + word) for word in words), np.uint64, len(words)).view(np.int64)


def joined_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The number of a phrase, from those of the phrase without its last and without its first word."""
    x = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)).view(np.int64)


class Frequent:
    """Which phrases are frequent: ranks of the most frequent ones, a bit map of all."""

    def __init__(self, ranked: np.ndarray, cells: np.ndarray, bits: np.ndarray):
        self.by_rank = ranked
        self.order = np.argsort(ranked)
        self.sorted = ranked[self.order]
        self.map = np.zeros(1 << MAP_BITS - 6, np.int64)
        self.map[cells] = bits

    def held(self, ids: np.ndarray) -> np.ndarray:
        places = ids & ((1 << MAP_BITS) - 1)
        return (self.map[places >> 6] >> (places & 63) & 1).astype(bool)

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 for phrases without one."""
        if not len(self.sorted):
            return np.full(len(ids), -1)
        near = np.minimum(np.searchsorted(self.sorted, ids), len(self.sorted) - 1)
        return np.where(self.sorted[near] == ids, self.order[near], -1)


def count_pairs(first: np.ndarray, second: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair once, with its count."""
    a, b = frequent.ranks(first), frequent.ranks(second)
    ranked = (a >= 0) & (b >= 0)
    side = RANKED // TILE
    tile = np.where(ranked, a // TILE * side + b // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    sizes[-1] = 0  # pairs without a tile
    dense = sizes >= DENSE
    out = []
    for k in np.flatnonzero(dense):
        own = tile == k
        table = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(table)
        out.append((frequent.by_rank[k // side * TILE + cells // TILE],
                    frequent.by_rank[k % side * TILE + cells % TILE], table[cells]))
    rest = ~dense[tile]
    first, second = first[rest], second[rest]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(first)])
    out.append((first[new], second[new], np.diff(new, append=len(first))))
    return tuple(np.concatenate(x) for x in zip(*out))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``id`` and ``n``; the row without a word counts all words of the language."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _ in by_language(batches):
            different = words.dictionary.to_pylist()
            counts = np.bincount(words.indices.to_numpy(), minlength=len(different))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(different) + 1), pa.string()),
                 pa.array([*(x.decode() for x in different), None], pa.string()),
                 pa.array(np.append(word_ids(lang, different), 0)), pa.array(np.append(counts, len(words)))],
                ["lang", "word", "id", "n"])

    return (docs.mapInArrow(run, "lang string, word string, id bigint, n bigint")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def count_longer(docs: DataFrame, length: int, frequent: Frequent, least: int) -> DataFrame:
    """Frequent phrases of ``length`` words: ids of the phrase without its last, and without its first word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, together in by_language(batches):
            ids = word_ids(lang, words.dictionary.to_pylist())[words.indices.to_numpy()]
            whole = np.ones(len(ids), bool)
            for _ in range(length - 2):  # to the phrases that the last round found
                ids, whole = joined_ids(ids[:-1], ids[1:]), whole[:-1] & whole[1:] & together[:len(ids) - 1]
            whole &= frequent.held(ids)
            pairs = np.flatnonzero(whole[:-1] & whole[1:] & together[:max(len(ids) - 1, 0)])
            found = count_pairs(ids[pairs], ids[pairs + 1], frequent)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "n"])

    return (docs.mapInArrow(run, "a bigint, b bigint, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def with_ids(pairs: DataFrame) -> DataFrame:
    """Adds ``id``, by the rule that tasks use while they count."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in "ab")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined_ids(a, b))], ["a", "b", "n", "id"])

    return pairs.mapInArrow(run, "a bigint, b bigint, n bigint, id bigint")


def frequent_phrases(phrases: DataFrame) -> Frequent:
    """What tasks need to know of a round's result; its size does not depend on the corpus."""
    ranked = phrases.orderBy(F.desc("n"), "id").limit(RANKED).select("id").toPandas()["id"]
    place = F.col("id").bitwiseAND((1 << MAP_BITS) - 1)
    cells = (phrases.groupBy(F.shiftright(place, 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits")).toPandas())
    return Frequent(ranked.to_numpy(np.int64), cells["cell"].to_numpy(np.int64), cells["bits"].to_numpy(np.int64))


def longer_phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Words and part counts of phrases, from those of the two phrases they consist of."""
    first = shorter.select(F.col("id").alias("a"), "lang", F.col("words").alias("_words"), "heads",
                           F.col("n").alias("n_first"))
    second = shorter.select(F.col("id").alias("b"), F.element_at("words", -1).alias("_last"), "tails",
                            F.col("n").alias("n_second"))
    return (with_ids(pairs).join(first, "a").join(second, "b")
            .select("lang", "id", "n", F.concat("_words", F.array("_last")).alias("words"),
                    F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
                    "a", "b", "n_first", "n_second"))


def lowest_cut(length: int) -> Column:
    """Score and part counts of the cut with the lowest score, the earliest among equal ones."""
    def whole(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    # Whole numbers of up to 38 digits.
    product = F.lit(1000).cast("decimal(4,0)") * whole(F.col("n")) * whole(F.col("n_words"))
    cuts = []
    for k in range(1, length):
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        cuts.append(F.struct(F.call_function("div", product, whole(left) * whole(right)).alias("score"),
                             F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words in each language that occur ``least`` times or more.

    Words are what stands between blanks, with A-Z in lower case; phrases do not
    cross punctuation marks or line ends.  A phrase's score compares its count
    with what its two parts would give by chance, for the cut where that is least.
    A phrase that never occurs outside one longer phrase is left out.  A null
    ``lang`` counts as ``und`` and a null text as empty; repeated rows count each
    time.  Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (those of its parts), ``n`` (all words) and ``score``.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    counted = write_once(count_words(docs).where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    totals = counted.where("word is null").select("lang", F.col("n").alias("n_words"))
    phrases = counted.where("word is not null").select(
        "lang", "id", "n", F.array("word").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    rounds = []
    for length in range(2, LONGEST + 1):
        pairs = write_once(count_longer(docs, length, frequent_phrases(phrases), least), "phrase-counts")
        phrases = write_once(longer_phrases(pairs, phrases), "phrases")
        rounds.append(phrases)
    scored = []
    for length, own in enumerate(rounds, 2):
        if length < LONGEST:  # an equal count means that the phrase stands in the longer one each time
            longer = rounds[length - 1]
            held = (longer.where("n = n_first").select(F.col("a").alias("id"))
                    .union(longer.where("n = n_second").select(F.col("b").alias("id"))))
            own = own.join(held, "id", "left_anti")
        own = own.join(totals, "lang").withColumn("cut", lowest_cut(length))
        scored.append(own.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"),
                                 "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score"))
    every = scored[0]
    for own in scored[1:]:
        every = every.union(own)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
