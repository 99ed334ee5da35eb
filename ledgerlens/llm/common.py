"""Readers and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

# Bytes of text that a Python worker handles at once.
SLICE_BYTES = 2_000_000

# What is no part of a word, once A-Z are lower case: ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder, so that they are computed once."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain_words(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the lower-case ``words`` of each text; a null text has none."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(key, F.filter(F.split(text, SEPARATORS), lambda w: w != "").alias("words"))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that ``column`` holds about ``limit`` bytes in each.

    A longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        edges = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def binary_column(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
