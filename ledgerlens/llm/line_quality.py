"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features, those of the lines beside it and the
label of the line before it decide together; forward and backward messages give
the probability that a line is good.  A document's score is the mean of these,
weighted by the length of the lines.  Labels of whole documents train the
model, as labels of all their lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, read_table, text_slices

SAMPLE_DOCUMENTS = 3000  # most labelled documents that train the model
STEPS = 150
RATE = 0.2
PENALTY = 1e-3
GOOD_FROM = 0.3

SYMBOL, CAPITAL = 1, 2
CHARACTERS = np.zeros(256, np.uint8)
CHARACTERS[list(b"#*$%&|<>!=@^~{}[]\\")] = SYMBOL
CHARACTERS[ord("A"):ord("Z") + 1] = CAPITAL


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that is not blank, and lines in each text.

    A text without such lines counts as one empty line.
    """
    lines, counts, numbers = [], [], []
    for text in texts:
        own = [x for x in text.encode().split(b"\n") if x.strip()] or [b""]
        seen = set()
        for line in own:
            words = line.split()
            numbers.append((len(words), len(set(words)), line in seen))
            seen.add(line)
        lines += own
        counts.append(len(own))
    words, distinct, repeated = np.array(numbers, float).T
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    kinds = CHARACTERS[np.frombuffer(b"\n".join([*lines, b""]), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    symbols, capitals = (np.add.reduceat((kinds == k).astype(np.int32), starts) for k in (SYMBOL, CAPITAL))
    share = distinct / np.maximum(words, 1)
    own = np.stack([np.log1p(words), sizes / np.maximum(words, 1) / 10, np.sqrt(symbols / sizes),
                    capitals / sizes, share, repeated, (1 - share) * np.log1p(words)], 1)
    counts = np.array(counts)
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[first + counts - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), sizes, counts


def good_lines(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected moves between labels.

    All texts advance together, the longest first, so that those which still
    have a line are always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    first, left = (np.cumsum(counts) - counts)[order], counts[order]
    own = np.stack([np.zeros(len(scores)), scores], 1)
    forward, backward = own.copy(), np.zeros_like(own)
    active = [int(np.searchsorted(-left, -t)) for t in range(left[0])]  # texts with over t lines
    for t in range(1, len(active)):
        now = first[:active[t]] + t
        forward[now] += np.logaddexp.reduce(forward[now - 1][:, :, None] + moves, 1)
    for t in range(len(active) - 1, 0, -1):
        now = first[:active[t]] + t
        backward[now - 1] = np.logaddexp.reduce(moves + (own[now] + backward[now])[:, None, :], 2)
    both = forward + backward
    total = np.logaddexp.reduce(both, 1)
    inner = np.setdiff1d(np.arange(len(scores)), first, assume_unique=True)
    joint = (forward[inner - 1][:, :, None] + moves + (own[inner] + backward[inner])[:, None, :]
             - total[inner][:, None, None])
    return np.exp(both[:, 1] - total), np.exp(joint).sum(0)


class LineModel:
    """Weights of the features and of moves between bad and good lines."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, centre: np.ndarray, scale: np.ndarray):
        self.weights, self.moves, self.centre, self.scale = weights, moves, centre, scale

    def score(self, texts: list[str]) -> np.ndarray:
        features, sizes, counts = line_features(texts)
        good, _ = good_lines((features - self.centre) / self.scale @ self.weights, self.moves, counts)
        first = np.cumsum(counts) - counts
        return np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes, first)


def fit(texts: list[str], labels: np.ndarray) -> LineModel:
    """Gradient ascent on the likelihood of the lines' labels, each document weighing the same."""
    if not len(texts):
        texts, labels = [""], np.array([1])
    features, _, counts = line_features(texts)
    centre, scale = features.mean(0), features.std(0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    features = (features - centre) / scale
    truth = np.repeat(labels, counts).astype(float)
    weight = np.repeat(1 / counts, counts)
    kept = counts[labels == 1] - 1, counts[labels == 0] - 1
    seen = np.array([[kept[1].sum(), 0], [0, kept[0].sum()]], float)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    for _ in range(STEPS):
        good, expected = good_lines(features @ weights, moves, counts)
        weights += RATE * (features.T @ ((truth - good) * weight) / len(texts) - PENALTY * weights)
        moves += RATE * ((seen - expected) / max(1, len(truth)) - PENALTY * moves)
    return LineModel(weights, moves, centre, scale)


def held_out() -> Column:
    """A fifth of documents that never train, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fits on at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE_DOCUMENTS).toPandas())
    return fit(rows["text"].tolist(), rows["quality"].to_numpy())


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every text; null and empty texts count as a blank line."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = model.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.clip(scores, 0, 1))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a model that its table's labels train."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
