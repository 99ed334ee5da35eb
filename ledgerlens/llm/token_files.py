"""Token ids as Parquet files for training, in ascending order of documents.

Each row holds one document with its ids as a list column.  The ids are
dictionary encoded, document keys and counts as deltas.  Small row groups and
pages, each with its minimum and maximum in the page index, let a reader fetch a
range of documents, or the metadata alone, without touching the other tokens.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, read_table, text_slices
from ledgerlens.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 600_000
LONGEST_CACHED = 64
PUNCTUATION = b".,;:!?#$%&*|()"

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # numbers without a dictionary are stored as deltas
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


class WordIds(dict):
    """Ids of words between blanks, packed as little-endian unsigned 32-bit integers.

    The tokenizer lower-cases, and never joins characters across white space or
    letters with punctuation.  Words can therefore be encoded once, apart from
    the punctuation behind them, and looked up afterwards.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)

    def look_up(self, words: list[bytes]) -> None:
        """Encodes words that are not known yet."""
        tokenize, parts = self.tokenizer.model.tokenize, {}
        for word in words:
            if word.isalpha() and word.islower():  # such letters pass the tokenizer's other steps unchanged
                self[word] = array("I", [token.id for token in tokenize(word.decode())]).tobytes()
                continue
            stem = word.rstrip(PUNCTUATION)
            if stem == word or not stem.decode()[-1:].isalpha():
                stem = word
            parts[word] = stem, word[len(stem):]
        new = list({part for both in parts.values() for part in both}.difference(self))
        encoded = self.tokenizer.encode_batch_fast([x.decode() for x in new],
                                                   add_special_tokens=False)
        for part, found in zip(new, encoded):
            self[part] = array("I", found.ids).tobytes()
        for word, (stem, rest) in parts.items():
            self[word] = self[stem] + self[rest]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and where each text's ids end."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        contents = []
        for text in texts:
            content = text.encode()
            # "<|" may begin the name of a special token, where case matters.
            contents.append(content if b"<|" in content else content.lower())
        data = np.frombuffer(b"\n".join([*contents, b""]), np.uint8)
        inside = (data != ord(" ")) & (data != ord("\n"))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        different = words.dictionary.to_pylist()
        new = [word for word in different if word not in self]
        self.look_up(new)
        packed = [self[word] for word in different]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self[word]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        word, own = words.indices.to_numpy(), np.cumsum(sizes) - sizes
        counts = sizes[word]
        until = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(packed), "<u4")[
            np.repeat(own[word] - until[:-1], counts) + np.arange(until[-1])]
        last = until[np.searchsorted(starts, np.cumsum([len(x) + 1 for x in contents]))]
        return np.insert(ids, last, END_ID), last + np.arange(1, len(texts) + 1)


@cache
def word_ids(tokenizer: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(tokenizer)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encodes every text and writes one row a document, sorted by ``doc_id``.

    ``tokenizer`` is the content of a tokenizer file.  A null text is empty.  An
    end id follows each document.  Rows that share a ``doc_id`` are all kept, in
    order of their text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, place = word_ids(tokenizer), 0
        for part in text_slices(batches):
            ids, ends = words.encode(part.column("text").to_pylist())
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.arange(place, place + len(ends))),
                 pa.array(np.diff(offsets).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.view(np.int32)))],
                ["doc_id", "place", "n_tokens", "token_ids"])
            place += len(ends)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (id_and_text(docs).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(run, f"doc_id {kind}, place bigint, n_tokens bigint, token_ids array<int>")
     .withColumn("part", F.spark_partition_id())
     .write.options(**FILE_OPTIONS).parquet(folder))


def document_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``start``, the number of ids before each document in all files.

    ``rows`` are documents of the ``files`` with ``part``, ``place`` and
    ``n_tokens``.  One total for each part comes from the counts in the files, then a
    running sum inside the part.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
             .select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(parts, "part")
            .withColumn("start", F.col("_before")
                        + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .drop("_before"))


def token_checksums(files: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    kept = ["part", "place", "doc_id", "n_tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            values, offsets = ids.values.to_numpy(), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    return (files.select(*kept, "token_ids")
            .mapInArrow(run, f"part int, place bigint, doc_id {kind}, n_tokens bigint, ids_crc32 bigint"))


def read_tokenizer(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the documents as token files and lists each document's place and checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, read_tokenizer())
    files = spark.read.parquet(folder)
    return document_starts(token_checksums(files), files).select("doc_id", "start", "n_tokens", "ids_crc32")
