"""Hard negatives: vectors of another label that come close to an anchor's positives.

Every vector is turned by one random rotation and stored as the signs of its
components, one bit each, with its length along that sign vector and the length
of the rest.  For an anchor, counting common bits gives its own length along the
sign vector.  By the Cauchy-Schwarz inequality the rests add no more than the
product of their lengths, so the score lies in a known interval.  Only vectors
whose interval reaches into the wanted range are scored, in whole numbers.

Anchors are handled in blocks of a fixed size against all vectors, so the number
of passes grows with the anchors while memory does not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import write_once
from ledgerlens.session import run_folder

UNITS = 256  # steps of a component to 1
BLOCK_VALUES = 1 << 20  # components of the anchors that one pass handles
PLANES = 6  # bits to which an anchor's components are rounded for counting
SLACK = 1e-5  # of both lengths, for rounding in 32-bit numbers
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 2048
LOWEST = np.iinfo(np.int64).min

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
          "positive_score bigint, negative_score bigint")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``units`` of the rows that take part."""
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * UNITS))
    return (known.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct("label", units.alias("units")).alias("_row"))
            .groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.label", "_row.units"))


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def packed_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def add_codes(vectors: DataFrame, size: int) -> DataFrame:
    """Adds each vector's signs after the rotation, its length along them and that of the rest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            units = batch.column("units")
            lengths = np.diff(units.offsets.to_numpy())
            values = np.zeros((batch.num_rows, size), np.int32)
            values[np.arange(size) < lengths[:, None]] = units.flatten().to_numpy()
            turned = values @ turn
            signs = turned >= 0
            along = np.abs(turned).sum(1) / size ** 0.5
            rest = np.sqrt(np.maximum((turned ** 2).sum(1) - along ** 2, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([x.tobytes() for x in values], pa.binary()),
                 pa.array([x.tobytes() for x in packed_bits(signs)], pa.binary()), pa.array(along), pa.array(rest)],
                ["vec_id", "label", "values", "signs", "along", "rest"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id bigint, label {kind}, values binary, signs binary, along double, rest double")


@dataclass
class Anchors:
    """A block of anchors, each with one or more ranges of scores to search."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lows: np.ndarray  # anchors x ranges
    highs: np.ndarray

    def prepare(self, turn: np.ndarray) -> None:
        """Rounds the turned components to a few bits, and keeps what the rounding costs."""
        turned = self.values @ turn
        self.lengths = np.sqrt((turned ** 2).sum(1)).astype(np.float32)
        self.least = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.least, 1e-9) / (2 ** PLANES - 1)
        steps = np.rint((turned - self.least[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.least[:, None] + self.step[:, None] * steps
        self.total = rounded.sum(1)
        self.error = np.sqrt(((turned - rounded) ** 2).sum(1)).astype(np.float32)
        self.planes = [packed_bits(steps >> k & 1 == 1) for k in range(PLANES)]

    def intervals(self, own: slice, signs: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the scores of some anchors with some vectors."""
        common = np.zeros((len(self.ids[own]), len(signs)), np.float32)
        for k, plane in enumerate(self.planes):
            common += np.bitwise_count(plane[own, None] & signs[None]).sum(2, dtype=np.float32) * np.float32(2 ** k)
        counts = np.bitwise_count(signs).sum(1, dtype=np.float32)
        positive = self.least[own, None].astype(np.float32) * counts + self.step[own, None].astype(np.float32) * common
        length = (2 * positive - self.total[own, None].astype(np.float32)) / np.float32(self.values.shape[1] ** 0.5)
        error, whole = self.error[own, None], self.lengths[own, None]
        other = np.sqrt(np.maximum(whole ** 2 - np.maximum(np.abs(length) - error, 0) ** 2, 0))
        width = along * error + rest * other + np.float32(SLACK) * whole * (along + rest) + np.float32(SLACK)
        return along * length - width, along * length + width


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores of each group, smaller ids first among equal ones."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    return order[np.arange(len(groups)) - np.searchsorted(groups, groups) < n]


def search(coded: DataFrame, anchors: Anchors, same_label: bool, n: int) -> DataFrame:
    """The ``n`` highest scores within each range of each anchor, from each part of the vectors.

    Returns ``anchor`` and ``range`` (places in the block), ``vec_id`` and ``score``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, ranges = anchors.values.shape[1], anchors.lows.shape[1]
        anchors.prepare(rotation(size))
        groups, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
        for part in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False)
            values = np.frombuffer(b"".join(part.column("values").to_pylist()), np.int32).reshape(-1, size)
            signs = np.frombuffer(b"".join(part.column("signs").to_pylist()), np.uint64).reshape(len(rows), -1)
            along, rest = (part.column(c).to_numpy().astype(np.float32) for c in ("along", "rest"))
            # A range that holds n scores needs only higher or equal ones.
            counts = np.bincount(groups, minlength=len(anchors.ids) * ranges)
            worst = np.full(len(counts), LOWEST)
            worst[groups] = scores  # sorted, so the last one of each group stays
            floors = np.maximum(np.where(counts == n, worst, LOWEST).reshape(-1, ranges), anchors.lows)
            found = [(groups, scores, ids)]
            for first in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
                own = slice(first, first + ANCHORS_AT_ONCE)
                low, high = anchors.intervals(own, signs, along, rest)
                wanted = (anchors.labels[own, None] == labels) == same_label
                wanted &= anchors.ids[own, None] != rows
                near = np.zeros_like(wanted)
                for k in range(ranges):
                    near |= (high >= floors[own, k, None]) & (low <= anchors.highs[own, k, None])
                a, b = np.nonzero(near & wanted)
                exact = np.einsum("ij,ij->i", anchors.values[a + first], values[b], dtype=np.int64)
                for k in range(ranges):
                    held = (exact >= floors[a + first, k]) & (exact <= anchors.highs[a + first, k])
                    found.append(((a[held] + first) * ranges + k, exact[held], rows[b[held]]))
            groups, scores, ids = map(np.concatenate, zip(*found))
            best = first_of_each(groups, scores, ids, n)
            groups, scores, ids = groups[best], scores[best], ids[best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (groups // ranges, groups % ranges, ids, scores)],
                                         ["anchor", "range", "vec_id", "score"])

    found = coded.mapInArrow(run, "anchor bigint, range bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def anchor_blocks(coded: DataFrame, step: int, size: int) -> Iterator[Anchors]:
    """All anchors in order of their ids, at most ``BLOCK_VALUES`` components at once."""
    anchors, last = coded.where(F.col("vec_id") % step == 0).select("vec_id", "label", "values"), None
    most = max(1, BLOCK_VALUES // size)
    while True:
        rest = anchors if last is None else anchors.where(F.col("vec_id") > last)
        rows = rest.orderBy("vec_id").limit(most).collect()
        if rows:
            values = np.frombuffer(b"".join(r["values"] for r in rows), np.int32).reshape(-1, size)
            every = np.full((len(rows), 1), LOWEST)
            yield Anchors(np.array([r.vec_id for r in rows]), np.array([r.label for r in rows]), values, every, ~every)
            last = rows[-1].vec_id
        if len(rows) < most:
            return


def hard_negatives(vectors: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and positive, the closest vectors of other labels just below the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components count in
    whole 256ths, rounded down, and a score is the inner product.  Anchors are the
    vectors whose id ``anchor_step`` divides; their positives are the ``positives``
    highest scores of their own label.  A negative scores no more than the positive
    and at least ``percent`` hundredths of it.  Equal scores are ordered by id.

    Rows with a null, NaN or infinite value take no part.  Of rows that share an
    id, the one with the smallest label, then components, counts.  A short vector
    counts as one with zeros at its end.  Scores that may pass 64 bits raise.
    """
    spark = vectors.sparkSession
    known = write_once(usable(vectors), "vector-units")
    largest = known.select(F.max(F.size("units")).alias("size"),
                           F.max(F.array_max(F.transform("units", F.abs))).alias("value")).first()
    size = -(-max(largest["size"] or 0, 1) // 64) * 64
    if size * (largest["value"] or 0) ** 2 >= 2 ** 62:
        raise ValueError("components are too large for scores of 64 bits")
    coded = write_once(add_codes(known, size), "vector-codes")
    folder, blocks = run_folder(spark, "hard-negatives"), []
    for anchors in anchor_blocks(coded, anchor_step, size):
        found = search(coded, anchors, True, positives).collect()  # a few for each anchor of the block
        near = {(r.anchor, r["rank"] - 1): (r.vec_id, r.score) for r in found}
        shape = len(anchors.ids), positives
        ids, scores = np.zeros(shape, np.int64), np.full(shape, -1)
        for place, (vec_id, score) in near.items():
            ids[place], scores[place] = vec_id, score
        # Below zero no score is both above and below: such ranges stay empty.
        anchors.lows, anchors.highs = -(-percent * scores // 100), scores
        pairs = spark.createDataFrame(
            [(a, k, int(anchors.ids[a]), *near[a, k]) for a, k in near],
            "anchor bigint, range bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        blocks.append(f"{folder}/{len(blocks)}")
        (search(coded, anchors, False, negatives).join(pairs, ["anchor", "range"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(blocks[-1]))
    return spark.read.schema(RESULT).parquet(*blocks) if blocks else spark.createDataFrame([], RESULT)
