"""Marginals against enumeration, and accuracy on documents that did not train."""

from __future__ import annotations

import itertools
import os

import numpy as np


from ledgerlens.llm import line_quality as q


def test_marginals_match_enumeration():
    chance = np.random.default_rng(3)
    counts = np.array([1, 4, 2])
    scores, moves = chance.normal(size=7), chance.normal(size=(2, 2))
    good, joint = q.good_lines(scores, moves, counts)
    expected, pairs, start = [], np.zeros((2, 2)), 0
    for n in counts:
        total, sums, own = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[start + i] * x for i, x in enumerate(labels))
                            + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            sums += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                own[a, b] += weight
        expected += list(sums / total)
        pairs += own / total
        start += n
    assert np.allclose(good, expected) and np.allclose(joint, pairs)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = q.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(rows) > 500 and good.predicted.mean() > 0.98 and 1 - bad.predicted.mean() > 0.9


def test_odd_texts(spark, documents):
    frame = documents([(1, None), (2, ""), (3, "x\n" * 5000), (3, "one"), (4, "y " * 50000)])
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id bigint, quality int")
    model = q.train(frame.withColumnRenamed("n_chars", "quality").drop("quality"), labels)
    rows = q.score(frame, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert q.score(documents([]), q.train(documents([]), labels)).count() == 0
