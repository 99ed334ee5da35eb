"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import byte_bpe

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
TEXTS = ["", " ", "  ", "a  b", "it's we'll they've o'clock 's's ''s 've", "x\n\n 'tis\t\n",
         "\n's", "12 345é ß…!!  　 y \xa0z", "a" * 5000, "ab ac" * 900, "don't'll 'rex 'l", "<|endoftext|>",
         "\x1c a\x1d", "日本語 テキスト 👩‍👩‍👧 ok"]


def reference():
    ranks = byte_bpe.read_ranks(byte_bpe.read_vocabulary())
    return ranks, tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_matches_tiktoken_on_odd_texts():
    ranks, library = reference()
    found = byte_bpe.encode_texts(TEXTS, byte_bpe.MergedPieces(ranks))
    assert [ids_of(x) for x in found] == [library.encode_ordinary(t) for t in TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aslvetrdm'' \n\t　1é!$") | st.characters(codec="utf-8", max_codepoint=0x2fff)), max_size=5))
def test_matches_tiktoken_on_random_texts(texts):
    ranks, library = REFERENCE
    found = byte_bpe.encode_texts(texts, byte_bpe.MergedPieces(ranks))
    assert [ids_of(x) for x in found] == [library.encode_ordinary(t) for t in texts]


REFERENCE = reference()


def test_round_trip_keeps_rows_and_nulls(documents):
    rows = [*enumerate(TEXTS), (3, "a  b"), (99, None)]
    vocabulary = byte_bpe.read_vocabulary()
    frame = documents(rows).withColumnRenamed("n_chars", "token_ids")
    out = byte_bpe.decode(byte_bpe.encode(frame, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in out) == sorted(
        (i, t or "") for i, t in rows)
    for row in out:
        assert row.n_tokens == len(row.token_ids) // 4 == len(row.token_ends) // 4
        assert not row.n_tokens or ids_of(row.token_ends)[-1] == len(row.decoded)


def test_empty_table(documents):
    vocabulary = byte_bpe.read_vocabulary()
    assert byte_bpe.decode(byte_bpe.encode(documents([]), vocabulary), vocabulary).count() == 0
