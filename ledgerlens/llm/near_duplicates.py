"""Groups near-duplicate documents by MinHash signatures and exact similarity.

The signature of a document has ``SIZE`` components of 16 bits, and documents
of a given similarity differ in few of them.  The components are cut into
chunks.  If two signatures differ in no more than ``RADIUS`` components, some
chunk of theirs differs in one at most, and so two documents meet if all but
one component of a chunk agree: each document is listed once for every
component left out.  Pairs that meet are confirmed on their full shingle sets.

Documents with equal sets are one node.  Groups of near copies would meet in
all pairs, so each document is first compared with the best connected one of
each list.  Only documents of a list that are in different components after that
need the rest of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import binary_column, id_and_text, read_table, text_slices, write_once
from ledgerlens.llm.graph import components

CHUNKS, CHUNK = 10, 5
SIZE = CHUNKS * CHUNK
RADIUS = 2 * CHUNKS - 1
# Documents of similarity 0.8 differ in 10 components on average, with a
# deviation of 2.8; no pair with more than this many is worth its exact sets.
WORTH = 22
MIN_PERCENT = 80
BLOCK = 1000  # documents of a long list that are compared at once

CACHED_WORDS = 500_000
SET_HASH = ("set_high", "set_low")


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


@cache
def word_hashes() -> WordHashes:
    """One table for all tasks of a Python worker."""
    return WordHashes()


def words_in(text: str) -> list[bytes]:
    """Words between ASCII blanks, with A-Z in lower case."""
    return text.encode().lower().split()


def spread(values: np.ndarray) -> np.ndarray:
    """Mixes the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Distinct hashes of all runs of ``length`` words; of the whole if it is shorter."""
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    length = min(length, len(hashes))
    runs = np.zeros(len(hashes) - length + 1 if length else 0, np.uint64)
    for i in range(length):
        runs = spread(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


def signatures(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """A row of ``size`` 16-bit components for each set, none of them empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    factors = np.random.default_rng(11).integers(1, 2 ** 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), size), np.uint16)
    for k, factor in enumerate(factors):
        smallest = np.minimum.reduceat(values * factor, starts)
        out[:, k] = spread(smallest) >> np.uint64(48)
    return out


def describe(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, a 128-bit hash of the set and the signature of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingle_hashes(words_in(t), shingle) for t in part.column("text").to_pylist()]
            filled = [i for i, x in enumerate(sets) if len(x)]
            prints: list[bytes | None] = [None] * len(sets)
            if filled:
                for i, row in zip(filled, signatures([sets[i] for i in filled])):
                    prints[i] = row.tobytes()
            digests = [np.frombuffer(xxhash.xxh3_128_digest(x.tobytes()), ">i8") for x in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()),
                 *[pa.array([int(d[i]) for d in digests], pa.int64()) for i in (0, 1)],
                 binary_column(prints)], ["doc_id", "n_shingles", *SET_HASH, "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, set_high bigint, set_low bigint, signature binary")


def listed(nodes: DataFrame) -> DataFrame:
    """One row with a ``key`` for each document and component left out of a chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.random.default_rng(12).integers(1, 2 ** 63, SIZE, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = b"".join(batch.column("signature").to_pylist())
            rows = spread(np.frombuffer(joined, np.uint16).reshape(-1, SIZE) + salts)
            chunks = rows.reshape(-1, CHUNKS, CHUNK)
            # the sum of all but one component, told apart by the one left out
            keys = spread(chunks.sum(2, keepdims=True) - chunks + salts.reshape(CHUNKS, CHUNK))
            ids = np.repeat(np.arange(batch.num_rows), SIZE)
            places = np.tile(np.arange(SIZE, dtype=np.int8), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids)), pa.array(keys.ravel().view(np.int64)),
                 pa.array(places)], ["doc_id", "key", "place"])

    kind = nodes.schema["doc_id"].dataType.simpleString()
    return nodes.select("doc_id", "signature").mapInArrow(run, f"doc_id {kind}, key bigint, place tinyint")


def near_signatures(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose signatures differ in few enough components."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                              .reshape(-1, SIZE) for c in ("one", "other"))
                near = (one != other).sum(1) <= WORTH
                yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = [nodes.select(F.col("doc_id").alias(n), F.col("signature").alias(s))
             for n, s in (("a", "one"), ("b", "other"))]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "one", "other").mapInArrow(
        run, pairs.select("a", "b").schema)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """Pairs of which the full shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(text: str) -> set[tuple[bytes, ...]]:
            words = words_in(text)
            return set(zip(*[words[i:] for i in range(min(shingle, len(words)))]))

        text, known = None, set()
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                if one != text:
                    text, known = one, runs(one)
                found = runs(other)
                shared = len(known & found)
                linked.append(100 * shared >= MIN_PERCENT * (len(known) + len(found) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = id_and_text(docs)
    sides = [texts.select(F.col("doc_id").alias(n), F.col("text").alias(s))
             for n, s in (("a", "one"), ("b", "other"))]
    return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "one", "other")
            .mapInArrow(run, pairs.select("a", "b").schema))


def with_centre(lists: DataFrame) -> DataFrame:
    """Each document of a list with the one that shares the most lists with others."""
    weight = lists.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = lists.join(weight, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    return (lists.join(centres, "key").where("doc_id <> centre")
            .select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))
            .distinct())


def packed_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and its set of shingles as sorted 32-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingle_hashes(words_in(t), shingle) for t in part.column("text").to_pylist()]
            packed = [np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary_column(packed)],
                                             ["doc_id", "runs"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, runs binary")


def similar_sets(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the others are similar enough, or within a hash collision of it."""
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes) + 1
    return 100 * shared >= MIN_PERCENT * (len(one) + sizes - shared)


def first_meeting(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The place of the first list that a document shares with each of the others."""
    same = (one == others).reshape(-1, CHUNKS, CHUNK)
    chunk = (same.sum(2) >= CHUNK - 1).argmax(1)
    return chunk * CHUNK + same[np.arange(len(same)), chunk].argmin(1)


def all_pairs(lists: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs of a list whose documents are not yet connected.

    A long list is dealt into blocks and every two blocks meet in a group of
    their own, so no task holds a whole list.  Only similar pairs leave it, each
    from the first list that the two share.
    """
    blocks = lists.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (lists.select("key", "place", "doc_id", "component").join(blocks, "key")
             .join(nodes.select("doc_id", "signature"), "doc_id").join(sets, "doc_id")
             .withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with")))
    ordered = (dealt.select("key", "low", "high", "own", "place", "doc_id", "component", "signature", "runs")
               .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))

    def compare(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of similar pairs in a table of whole groups."""
        group = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
        edges = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1).tolist(), table.num_rows]
        block, place = table.column("own").to_numpy(), table.column("place").to_numpy()
        _, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
        coarse = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SIZE)
        sets = [np.frombuffer(x, np.uint32) for x in table.column("runs").to_pylist()]
        for start, end in zip(edges, edges[1:]):
            two = group[1, start] != group[2, start]
            inside, counts = np.unique(component[start:end], return_counts=True)
            largest = inside[counts.argmax()]
            for i in range(start, end):
                if component[i] == largest:  # met from the other side
                    continue
                others = np.arange(start, end)
                # of two small components, the pair is taken from the higher one
                wanted = (component[start:end] == largest) | (component[start:end] < component[i])
                if two:
                    wanted &= block[start:end] != block[i]
                others = others[wanted]
                others = others[first_meeting(coarse[i], coarse[others]) == place[i]]
                others = others[(coarse[others] != coarse[i]).sum(1) <= WORTH]
                if len(others):
                    others = others[similar_sets(sets[i], [sets[k] for k in others])]
                    yield np.full(len(others), i), others

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            found = list(compare(table)) if table.num_rows else []
            if found:
                ids = table.column("doc_id").combine_chunks()
                one, other = (ids.take(pa.array(np.concatenate(side))) for side in zip(*found))
                low = pa.compute.less(one, other)
                yield pa.RecordBatch.from_arrays(
                    [pa.compute.if_else(low, one, other), pa.compute.if_else(low, other, one)], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            same = np.ones(batch.num_rows, bool)
            for name in ("key", "low", "high"):
                same &= batch.column(name).to_numpy() == batch.column(name)[-1].as_py()
            cut = batch.num_rows - (int(same[::-1].argmin()) if not same.all() else batch.num_rows)
            if cut or (waiting and not same_group(waiting[-1], batch)):
                yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from pairs(pa.Table.from_batches(waiting))

    kind = lists.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"a {kind}, b {kind}")


def same_group(last: pa.RecordBatch, batch: pa.RecordBatch) -> bool:
    """Whether a batch begins with the group that the one before it ends with."""
    return all(last.column(name)[-1] == batch.column(name)[0] for name in ("key", "low", "high"))


def still_open(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Lists whose documents are in several components."""
    placed = (lists.select("key", "place", "doc_id")
              .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    several = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("key"))
    return placed.join(several, "key")


def numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a number for each different text of an id, and how many such numbers an id has.

    ``own_id`` keeps the order of the ids: it is the id times that many, and the number.
    """
    keyed = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    different = keyed.select("doc_id", "_text").distinct()
    most = different.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if most == 1:
        return docs.withColumn("own_id", F.col("doc_id")), 1
    order = Window.partitionBy("doc_id").orderBy("_text")
    places = different.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_own"),
                              (F.col("doc_id") * most + F.row_number().over(order) - 1).alias("own_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_own"))
    return keyed.join(places, same).drop("_text", "_own", "_id"), most


def near_duplicates(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """The component of every row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of runs of ``shingle`` words have a
    similarity of 0.8 or more, and a component is named by its smallest
    ``doc_id``, which is the one kept.  Documents without words, null texts
    among them, are linked with nothing.  Different texts that share a ``doc_id``
    are documents of their own.
    """
    own, most = numbered(docs)
    found = text_components(own.select(F.col("own_id").alias("doc_id"), "text"), shingle)
    if most == 1:
        return found
    return (found.withColumns({c: F.floor(F.col(c) / most).cast(docs.schema["doc_id"].dataType)
                               for c in ("doc_id", "component_id")})
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def text_components(docs: DataFrame, shingle: int) -> DataFrame:
    """:func:`near_duplicates` for a table in which each ``doc_id`` has one text."""
    described = write_once(describe(docs, shingle), "signatures")
    nodes = write_once(described.where("n_shingles > 0").groupBy(*SET_HASH).agg(
        F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")), "nodes")

    keys = listed(nodes)
    often = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    lists = write_once(keys.join(often, "key"), "lists")
    texts = write_once(id_and_text(docs).join(lists.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    met = write_once(near_signatures(with_centre(lists), nodes), "pairs")
    found = components(confirmed(met, texts, shingle))
    open_lists = write_once(still_open(lists, found), "open-lists")
    rest = write_once(all_pairs(open_lists, nodes, packed_sets(texts, shingle))
                      .join(met, ["a", "b"], "left_anti"), "pairs")
    final = components(confirmed(rest, texts, shingle).union(found))

    placed_nodes = (nodes.select(*SET_HASH, "doc_id")
                    .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select(*SET_HASH, F.coalesce("component", "doc_id").alias("component_id")))
    filled = described.where("n_shingles > 0").join(placed_nodes, list(SET_HASH))
    empty = described.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (filled.select(columns).unionByName(empty.select(columns))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by pairs of words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=2)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component.

    Each row is judged by its own text: of rows that share a ``doc_id``, one can go
    and another stay.
    """
    own, most = numbered(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    found = text_components(own.select(F.col("own_id").alias("doc_id"), "text"), 5)
    copies = (found.where(F.floor(F.col("doc_id") / most) != F.floor(F.col("component_id") / most))
              .select(F.col("doc_id").alias("own_id")).distinct())
    return own.join(copies, "own_id", "left_anti").select("row.*")
