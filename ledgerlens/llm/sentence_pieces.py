"""SentencePiece encoding that keeps the place of every piece in the original text.

A text is first normalised as the model says: at each place the longest key of
its compiled character map is replaced.  Along the way, every byte of the
normalised text is tied to the byte of the original at which its source ends.
Pieces never reach across the start of a white-space run, so each run with the
word behind it is encoded once and looked up afterwards.  The pieces' own lengths
then lead back to the bytes of the original text that each piece stands for.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, read_table, text_slices

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space inside pieces
CACHED_SEGMENTS = 400_000
LONGEST_CACHED = 64


class CharacterMap:
    """A compiled character map: a double-array trie of keys, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, place: int) -> tuple[int, bytes] | None:
        """Length of the longest key that starts at ``place``, and what replaces it."""
        units, found = self.units, None
        node = self.offset(units[0])
        for i in range(place, len(data)):
            node ^= data[i]
            if node >= len(units) or units[node] & 0x800000FF != data[i]:
                break
            unit = units[node]
            node ^= self.offset(unit)
            if unit & 0x100:  # a key ends here
                start = units[node] & 0x7FFFFFFF
                found = i + 1 - place, self.replacements[start:self.replacements.index(0, start)]
        return found

    @staticmethod
    def offset(unit: int) -> int:
        return unit >> 10 << (8 if unit & 0x200 else 0)

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each the place where its source ends."""
        if not self.units:
            return data, np.arange(1, len(data) + 1, dtype=np.int32)
        parts, ends, place = [], [], 0
        while place < len(data):
            found = self.longest(data, place)
            if found:
                place += found[0]
                parts.append(found[1])
                ends += [place] * len(found[1])
            else:  # one character as it is
                after = place + 1
                while after < len(data) and data[after] & 0xC0 == 0x80:
                    after += 1
                parts.append(data[place:after])
                ends += range(place + 1, after + 1)
                place = after
        return b"".join(parts), np.array(ends, np.int32)


class PieceEncoder(dict):
    """Segments (white space and what follows it) to their ids, packed as 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        content = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = content.normalizer_spec
        if (rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or content.trainer_spec.treat_whitespace_as_suffix or not content.trainer_spec.byte_fallback):
            raise ValueError("the model must keep white space, put a blank before texts and fall back to bytes")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        rules.precompiled_charsmap = b""  # texts come here normalised
        self.library = SentencePieceProcessor(model_proto=content.SerializeToString())
        pieces = [self.library.id_to_piece(i) for i in range(len(self.library))]
        joined = any(BLANK in piece.lstrip(BLANK) for piece in pieces)
        self.segments = re.compile("(?s).+" if joined else " +[^ ]*").findall
        self.end = self.library.eos_id()
        self.content = [self.bytes_of(i, piece) for i, piece in enumerate(pieces)]
        self.widths = np.array([len(own) + 2 * own.count(b" ") for own in self.content], np.int32)
        self[" "] = array("i", [self.library.piece_to_id(BLANK)]).tobytes()

    def bytes_of(self, i: int, piece: str) -> bytes:
        if self.library.is_control(i) or self.library.is_unknown(i):
            return b""
        return bytes([int(piece[1:-1], 16)]) if self.library.is_byte(i) else piece.replace(BLANK, " ").encode()

    def look_up(self, segments: set[str]) -> None:
        new = list(segments)
        # The library puts back the blank that is cut off here.
        for segment, ids in zip(new, self.library.encode([x[1:] for x in new], num_threads=1)):
            self[segment] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with the end id, and the byte of the text at which each ends."""
        if len(self) > CACHED_SEGMENTS:
            blank = self[" "]
            self.clear()
            self[" "] = blank
        normal = [self.characters.normalise(text.encode()) for text in texts]
        split = [self.segments(" " + data.decode().replace(BLANK, " ")) if data else [] for data, _ in normal]
        new = set().union(*split).difference(self)
        self.look_up(new)
        end = array("i", [self.end]).tobytes()
        for (data, sources), segments in zip(normal, split):
            ids = np.frombuffer(b"".join([*map(self.__getitem__, segments), end]), np.int32)
            blanks = np.frombuffer(data, np.uint8) == ord(" ")
            # The first three bytes are the blank before the text: they have no source.
            ends = np.concatenate([np.zeros(4, np.int32), np.repeat(sources, np.where(blanks, 3, 1))])
            yield ids, ends[np.cumsum(self.widths[ids])]
        for segment in new:
            if len(segment) > LONGEST_CACHED:
                del self[segment]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the blank that encoding puts before it."""
        data = b"".join(map(self.content.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model)


def list_column(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), pa.int32()))


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every text as the sentencepiece library gives them, with an end id.

    ``model`` is the content of a model file.  Returns ``doc_id``, ``token_ids``
    and ``token_ends``: the UTF-8 byte of the original text at which each piece
    ends; a piece starts where the one before it ends.  A null text is empty and
    has the end id alone.  Repeated rows give repeated results; columns other
    than ``doc_id`` and ``text`` play no part.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for part in text_slices(batches):
            ids, ends = zip(*encoder.encode(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), list_column(ids), list_column(ends)],
                                             ["doc_id", "token_ids", "token_ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, token_ids array<int>, token_ends array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the text that the ids stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = [encoder.decode(ids) for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())],
                    ["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return (encoded.select("doc_id", "token_ids")
            .mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string"))


def read_model(folder: str | None = None) -> bytes:
    """Content of the model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests show that both directions hold."""
    model = read_model()
    decoded = decode(encode(read_table(spark, sf_dir, "documents"), model), model)
    numbers = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(numbers, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
