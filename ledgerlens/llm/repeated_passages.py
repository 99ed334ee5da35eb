"""Removes passages that an earlier document already holds.

A passage counts from ``LENGTH`` bytes on.  Windows of that length are compared
by hashes, not ordered by their bytes: those that agree in a 32-bit digit and in
a 64-bit digest of their bytes count as repeated.

The digit of a window is the smallest hash of its 16-byte strings.
Neighbouring windows mostly share it, so a run of them is one entry: the digit
and a digest of the bytes the run spans.  Runs whose bytes an earlier document
holds are repeated as a whole.  Only where runs share the digit but not the
bytes, at the edges of a passage, a second pass compares the single windows.  Runs
go there as text, which is far smaller than a digest for each window, to the task
that has their digit.  Where very many runs share a digit, the digests of their
windows are dealt out instead, so that no task gets them all.
Documents are dealt into blocks, every block sends each different entry once,
and so even a passage of all documents meets as one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import binary_column, read_table

LENGTH = 50  # bytes
GRAM = 16
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # of text whose entries are ordered together

MOST_ALIKE = 20_000  # runs of one digit that go to one task as text

NEW, REPEATED, MIXED, OFTEN = 0, 1, 2, 3  # what the documents before say of an entry
RUNS, WINDOWS, TEXTS = 1, 2, 3  # kinds of entries

ENTRIES = "step int, bucket int, block int, digits binary, digests binary, counts binary, places binary"
ANSWERS = "step int, bucket int, block int, answer binary"


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def digest(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, longest: int) -> np.ndarray:
    """Hash of the bytes from each start on; ``words`` has the eight bytes at every place."""
    out = np.zeros(len(starts), np.uint64) + np.asarray(sizes, np.uint64)
    for offset in range(0, longest, 8):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[starts + np.minimum(offset, sizes - 8)])
    return out


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), reach * 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def places_in(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` places from each start on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on; ``data`` ends with at least eight spare bytes."""
    return np.ndarray((len(data) - 8,), "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)


class Entries:
    """Different entries of a block, by bucket and then in order of documents."""

    def __init__(self, digits: np.ndarray, digests: np.ndarray, docs: np.ndarray, by: np.ndarray, buckets: int):
        _, first, self.entry = np.unique(digests, return_index=True, return_inverse=True)
        bucket = (by[first] % np.uint64(buckets)).astype(np.int64)
        self.order = np.lexsort((first, bucket))
        self.first, self.bucket = first[self.order], bucket[self.order]
        self.digits, self.digests, self.docs = digits[self.first], digests[self.first], docs[self.first]
        self.own = docs, docs[first][self.entry]  # of each occurrence, and of its entry's first

    def rows(self, step: int, block: int, places: np.ndarray) -> Iterator[tuple]:
        edges = [0, *(np.flatnonzero(np.diff(self.bucket)) + 1).tolist(), len(self.bucket)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                held, counts = np.unique(self.docs[a:b], return_counts=True)
                yield (step, int(self.bucket[a]), block, self.digits[a:b].tobytes(), self.digests[a:b].tobytes(),
                       counts.astype(np.uint32).tobytes(), places[held].tobytes())

    def answers(self, replies: dict[int, bytes]) -> np.ndarray:
        """The answer for each occurrence."""
        joined = np.frombuffer(b"".join(replies[b] for b in sorted(replies)), np.uint8)
        of_entry = np.empty(len(joined), np.uint8)
        of_entry[self.order] = joined
        found = of_entry[self.entry]
        later = self.own[0] > self.own[1]
        return np.where(later, REPEATED, found)


class Block:
    """The texts of a block in order of documents, and their windows."""

    def __init__(self, table: pa.Table, buckets: int):
        self.table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        self.buckets = buckets
        self.places = self.table.column("place").to_numpy()
        texts = self.table.column("text").combine_chunks().cast(pa.large_binary()).to_pylist()
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data = np.frombuffer(b"".join([*texts, bytes(128)]), np.uint8)
        self.ends = np.cumsum(self.sizes)
        _, self.ranks = np.unique(self.places, return_inverse=True)  # rows of one id are one document
        self.known = np.unique(self.places)
        n = int(self.ends[-1]) if len(texts) else 0
        self.words = words_at(self.data)
        self.runs = None
        if n < LENGTH:
            return
        grams = mix(self.words[:n] * np.uint64(0xA24BAED4963EE407) + self.words[8:n + 8])
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
        lowest = smallest_ahead(ranked[:n - GRAM + 1], LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)
        row = np.repeat(np.arange(len(texts)), self.sizes)[:len(lowest)]
        valid = np.arange(len(lowest)) + LENGTH <= self.ends[row]
        change = np.ones(len(lowest), bool)
        change[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (valid[1:] != valid[:-1])
        starts = np.flatnonzero(change)
        counts = np.diff(np.append(starts, len(lowest)))
        kept = valid[starts]
        starts, counts = starts[kept], counts[kept]
        if not len(starts):
            return
        self.starts, self.counts, self.docs = starts, counts, self.ranks[row[starts]]
        digits = grams[lowest[starts].astype(np.int64)]
        self.bucket = ((digits & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
        self.runs = Entries((digits >> np.uint64(32)).astype(np.uint32),
                            digest(self.words, starts, counts + (LENGTH - 1), 2 * LENGTH - GRAM), self.docs,
                            digits & np.uint64(0xFFFFFFFF), buckets)

    def windows(self, answers: np.ndarray) -> tuple[np.ndarray, Entries] | None:
        """Single windows of the runs whose digit very many share."""
        mixed = np.flatnonzero(answers == OFTEN)
        if not len(mixed):
            return None
        counts = self.counts[mixed]
        starts = places_in(self.starts[mixed], counts)
        values = digest(self.words, starts, LENGTH, LENGTH)
        second = (mix(self.words[starts] + values) >> np.uint64(32)).astype(np.uint32)
        return starts, Entries(second, values, np.repeat(self.docs[mixed], counts),
                               values >> np.uint64(32), self.buckets)

    def mixed_runs(self, answers: np.ndarray) -> np.ndarray:
        """Runs that are compared as text, by bucket and then in order of documents."""
        mixed = np.flatnonzero(answers == MIXED)
        return mixed[np.argsort(self.bucket[mixed], kind="stable")]

    def text_rows(self, block: int, runs: np.ndarray) -> Iterator[tuple]:
        for own in np.split(runs, np.flatnonzero(np.diff(self.bucket[runs])) + 1):
            if len(own):
                held, counts = np.unique(self.docs[own], return_counts=True)
                text = self.data[places_in(self.starts[own], self.counts[own] + LENGTH - 1)]
                yield (TEXTS, int(self.bucket[own[0]]), block, self.counts[own].astype(np.uint8).tobytes(),
                       text.tobytes(), counts.astype(np.uint32).tobytes(), self.known[held].tobytes())

    def covered(self, first: dict[int, bytes], second: dict[int, bytes], third: dict[int, bytes]) -> np.ndarray:
        """Which bytes repeated windows cover."""
        change = np.zeros(int(self.sizes.sum()) + 1, np.int64)
        if self.runs is not None:
            answers = self.runs.answers(first)
            whole = answers == REPEATED
            np.add.at(change, self.starts[whole], 1)
            np.add.at(change, self.starts[whole] + self.counts[whole] + LENGTH - 1, -1)
            runs = self.mixed_runs(answers)
            starts = places_in(self.starts[runs], self.counts[runs])
            found = [starts[np.frombuffer(b"".join(third[b] for b in sorted(third)), np.uint8) == REPEATED]]
            if single := self.windows(answers):
                found.append(single[0][single[1].answers(second) == REPEATED])
            for starts in found:
                np.add.at(change, starts, 1)
                np.add.at(change, starts + LENGTH, -1)
        return np.cumsum(change)[:-1] > 0


def replies_of(table: pa.Table, step: int) -> dict[int, bytes]:
    return {r["bucket"]: r["answer"] for r in table.to_pylist() if r["step"] == step}


def as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def arrow_schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in text.split(", "))])


def order_bucket(table: pa.Table) -> pa.Table:
    """Answers for all entries of a bucket: whether an earlier document holds the same."""
    rows = table.to_pylist()
    if rows[0]["step"] == TEXTS:
        return order_texts(rows)
    digits, digests = joined(rows, "digits", np.uint32), joined(rows, "digests", np.uint64)
    places = np.repeat(joined(rows, "places", np.int64), joined(rows, "counts", np.uint32))
    answers = held_before(digests, digits, places)
    holders = np.flatnonzero(answers == NEW)
    holders = holders[np.lexsort((places[holders], digits[holders]))]
    _, starts, group, sizes = np.unique(digits[holders], return_index=True, return_inverse=True, return_counts=True)
    lowest, highest = places[holders[starts]], places[holders[np.append(starts[1:], len(holders)) - 1]]
    several = np.where(lowest < highest, np.where(sizes > MOST_ALIKE, OFTEN, MIXED), NEW)
    answers[holders] = several[group]
    return answer_table(rows, answers, [len(r["digests"]) // 8 for r in rows])


def order_texts(rows: list[dict]) -> pa.Table:
    """Answers for each window of runs that come as text."""
    counts = joined(rows, "digits", np.uint8).astype(np.int64)
    places = np.repeat(np.repeat(joined(rows, "places", np.int64), joined(rows, "counts", np.uint32)), counts)
    words = words_at(np.frombuffer(b"".join([*(r["digests"] for r in rows), bytes(128)]), np.uint8))
    sizes = counts + LENGTH - 1
    starts = places_in(np.cumsum(sizes) - sizes, counts)
    values = digest(words, starts, LENGTH, LENGTH)
    second = (mix(words[starts] + values) >> np.uint64(32)).astype(np.uint32)
    return answer_table(rows, held_before(values, second, places),
                        [int(np.frombuffer(r["digits"], np.uint8).sum(dtype=np.int64)) for r in rows])


def joined(rows: list[dict], name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind)


def held_before(digests: np.ndarray, digits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """REPEATED where an equal entry stands at a smaller place, else NEW."""
    order = np.lexsort((places, digits, digests))
    new = np.ones(len(order), bool)
    new[1:] = (digests[order][1:] != digests[order][:-1]) | (digits[order][1:] != digits[order][:-1])
    earliest = places[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    answers = np.zeros(len(order), np.uint8)
    answers[order] = places[order] > earliest
    return answers


def answer_table(rows: list[dict], answers: np.ndarray, sizes: list[int]) -> pa.Table:
    edges = np.cumsum([0, *sizes]).tolist()
    return as_table([(r["step"], r["bucket"], r["block"], answers[a:b].tobytes())
                     for r, a, b in zip(rows, edges, edges[1:])], arrow_schema(ANSWERS))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if a string of ``LENGTH`` bytes over it also stands in a document
    with a smaller ``doc_id``.  A null text is empty, a null ``doc_id`` is the
    smallest, and rows that share a ``doc_id`` do not remove each other's bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63))
    texts = docs.select("doc_id", place.alias("place"), text.alias("text"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    schema = arrow_schema(ENTRIES)

    def runs(table: pa.Table) -> pa.Table:
        block = Block(table, buckets)
        number = table.column("block")[0].as_py()
        return as_table(list(block.runs.rows(RUNS, number, block.known)) if block.runs else [], schema)

    def windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return as_table([], schema)
        block = Block(table, buckets)
        answers = block.runs.answers(replies_of(replies, RUNS))
        number = table.column("block")[0].as_py()
        rows = list(block.text_rows(number, block.mixed_runs(answers)))
        if single := block.windows(answers):
            rows += single[1].rows(WINDOWS, number, block.known)
        return as_table(rows, schema)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, buckets)
        gone = block.covered(*(replies_of(replies, step) for step in (RUNS, WINDOWS, TEXTS)))
        counts, kept, start = [], [], 0
        for end in block.ends.tolist():
            own = gone[start:end]
            counts.append((end - start, int(own.sum()), int((own[1:] & ~own[:-1]).sum() + own[:1].sum())))
            kept.append(block.data[start:end][~own].tobytes())
            start = end
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
        return pa.table([block.table.column("doc_id"), *columns, binary_column(kept)],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    grouped = texts.groupBy("block")
    first = grouped.applyInArrow(runs, ENTRIES).groupBy("bucket").applyInArrow(order_bucket, ANSWERS)
    second = (grouped.cogroup(first.groupBy("block")).applyInArrow(windows, ENTRIES)
              .groupBy("step", "bucket").applyInArrow(order_bucket, ANSWERS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return grouped.cogroup(first.union(second).groupBy("block")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what stays."""
    return remove_repeated(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
