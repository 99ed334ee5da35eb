"""Token files against the tokenizers library on whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ledgerlens.llm import token_files

TEXTS = ["One two  two\nthree's", "", None, "É é ́x ΣΑΣ ΑΣ\n", "a<|endoftext|>b c", "x" * 3000,
         "\x1c\x1d a\xa0b\t c", "12345 !!!?? don't",
         "The END. Été.... a<. b…! <|ENDOFTEXT|> 12.", "<|x THE.", "DON'T'S' $$$ x'S.",
         " \n ", "The quick brown internationalisation " * 40]


def test_ids_places_and_checksums(spark, documents, tmp_path):
    rows = [(10 * i, text) for i, text in enumerate(TEXTS)][::-1] + [(20, "again"), (30, "z"), (30, "a b c d e f g"), (30, "m n")]
    content = token_files.read_tokenizer()
    folder = str(tmp_path / "files")
    token_files.write_token_files(documents(rows), folder, content)
    files = spark.read.parquet(folder)
    found = token_files.document_starts(token_files.token_checksums(files), files).orderBy(
        "doc_id", "start").collect()
    library, start = Tokenizer.from_str(content), 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_encodings_and_page_index(documents, tmp_path):
    folder = tmp_path / "files"
    token_files.write_token_files(documents([(i, "some words " * 20) for i in range(50)]),
                                  str(folder), token_files.read_tokenizer())
    group = pq.ParquetFile(next(folder.glob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i)
               for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["token_ids"].encodings
    assert columns["doc_id"].has_column_index and columns["token_ids"].has_offset_index


def test_empty_table(spark, documents, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(documents([]), folder, token_files.read_tokenizer())
    files = spark.read.parquet(folder)
    assert token_files.document_starts(token_files.token_checksums(files), files).count() == 0
