"""The stages one after the other: on given documents, and on made-up ones whose fate is known."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import personal_data


def prose(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeilnorst", k=chance.randint(2, 8))) for _ in range(n))


def test_stages_keep_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    ids = [r.doc_id for r in encoded.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
    assert {"token_ids", "token_ends", "n_tokens"} <= set(encoded.columns)


def test_each_stage_takes_effect(spark, documents, scratch):
    clean = {i: prose(i, 60 + i) for i in range(40)}
    item = prose(900, 40)
    # The address is made up for this test.
    rows = [*clean.items(), (100, "too short"), (101, clean[3]), (102, clean[4] + " changed"),
            (103, f"{prose(901, 30)} {item} {prose(902, 30)}"), (104, f"{prose(903, 70)} ada@example.org")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == {i for i, _ in rows} - {100}
    assert kept["near-duplicates"] == set(clean) | {103, 104}
    assert kept["benchmark decontamination"] == kept["byte-level BPE"] == set(clean) | {104}
    redacted = spark.read.parquet(f"{scratch}/{list(kept).index('personal data')}")
    texts = {r.doc_id: r.text for r in redacted.select("doc_id", "text").collect()}
    assert texts == clean | {104: f"{prose(903, 70)} [EMAIL]"}


def test_redaction_learns_from_all_texts(spark, documents, monkeypatch):
    # The numbers are made up for this test.
    rows = [(i, f"text {i}: " + "5550109999, " * 300) for i in range(80)]
    learned = []
    monkeypatch.setattr(personal_data, "learn", lambda spans: learned.append(spans) or personal_data.Judge())
    corpus_pipeline.personal_data_redaction(spark, documents(rows), "")
    assert learned[0].agg(F.sum("n")).first()[0] == 24_000
