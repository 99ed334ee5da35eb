"""Pieces, places and texts against the sentencepiece library on whole texts."""

from __future__ import annotations

import pathlib

import sentencepiece
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ledgerlens.llm import sentence_pieces

TEXTS = ["Hello  world\n x", "", None, "  a ", " ", "   ", "ﬁ ½ Ａ　b​ é\t z\r\n",
         "\U0001f642 x\x00y\x01", "<s> </s> <unk> <0x41> ▁a▁▁ b", "� a", "x" * 3000, "word " * 2000,
         "漢字かな 한글 \U00020000"]


def test_ids_and_texts_equal_the_library(spark, documents):
    model = sentence_pieces.read_model()
    rows = [*enumerate(TEXTS), (0, TEXTS[0])]
    encoded = sentence_pieces.encode(documents(rows), model)
    decoded = sentence_pieces.decode(encoded, model).collect()
    library = SentencePieceProcessor(model_proto=model)
    want = sorted((i, library.encode(text or "", add_eos=True)) for i, text in rows)
    assert sorted((r.doc_id, r.token_ids) for r in decoded) == want
    assert all(r.decoded == library.decode(r.token_ids) for r in decoded)


def test_places_give_back_each_piece(spark, documents):
    model = sentence_pieces.read_model()
    content = sentence_pieces.piece_encoder(model).content
    for row in sentence_pieces.encode(documents(enumerate(TEXTS)), model).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        starts = [0, *row.token_ends[:-1]]
        assert row.token_ends[-1] == len(data)
        for i, (token, start, end) in enumerate(zip(row.token_ids, starts, row.token_ends)):
            own = data[start:end].replace("▁".encode(), b" ")
            assert own == (content[token] if i else content[token].removeprefix(b" "))


def test_compiled_map_replaces_the_longest_key():
    folder = pathlib.Path(sentencepiece.__file__).parent / "package_data"
    characters = sentence_pieces.CharacterMap((folder / "nfkc.bin").read_bytes())
    library = SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, escape_whitespaces=False,
                                      remove_extra_whitespaces=False)
    for text in [*filter(None, TEXTS), "éﬃx①", "각"]:
        normal, ends = characters.normalise(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(ends) == len(normal) and (ends[1:] >= ends[:-1]).all()
    normal, ends = characters.normalise("aﬁb".encode())
    assert (normal, ends.tolist()) == (b"afib", [1, 4, 4, 5])


def test_empty_table(documents):
    assert sentence_pieces.encode(documents([]), sentence_pieces.read_model()).count() == 0
