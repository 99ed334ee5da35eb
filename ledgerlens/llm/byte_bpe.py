"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression.  Every code point
gets a symbol from a class table, every symbol stands for a transition of a
small automaton, and the composition of transitions is associative.  A blocked
prefix scan over a composition table therefore yields the state before each
code point, and with it the place where each piece starts.  Pieces then go
through cached pair merging.  The byte offset at which each token ends is kept,
and decoding places all tokens of a batch at once by these offsets.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import binary_column, id_and_text, read_table, text_slices

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Symbols of the automaton.  A space or other white space counts by what follows it.
LETTER, NUMBER, OTHER = 0, 1, 2
GLUE = 3  # a space before a visible character: it joins the piece that follows
LONE = 4  # other white space before a visible character: a piece of its own
BLANK = 5  # white space before white space or the end
SHORT_SUFFIX, LONG_SUFFIX = 6, 7  # an apostrophe before s t m d, or before re ve ll
BREAK = 8  # between two texts

# States: what the piece so far accepts.
(CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_GLUE, IN_BLANK, ONE_LEFT, TWO_LEFT) = range(8)

# White space of Unicode (property White_Space) other than the space itself.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

CACHED_PIECES = 300_000
LONGEST_CACHED = 64


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a new piece starts with it."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return CLOSED, False
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHER, AFTER_GLUE):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT_SUFFIX else TWO_LEFT), True
    if symbol in (LETTER, NUMBER, OTHER):
        opened = (IN_LETTERS, IN_NUMBERS, IN_OTHER)[symbol]
        return opened, state not in (opened, AFTER_GLUE)
    if symbol == BLANK:
        return IN_BLANK, state != IN_BLANK
    return {GLUE: AFTER_GLUE, LONE: CLOSED, BREAK: CLOSED}[symbol], True


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition table, states, number of each symbol's transition, and piece starts.

    All transitions that compositions of the symbols' own can reach are
    numbered, the symbols' first.  ``compose[a, b]`` is "first a, then b".
    """
    moves = [tuple(step(s, symbol)[0] for s in range(8)) for symbol in range(9)]
    known = list(dict.fromkeys(moves))
    number = {move: i for i, move in enumerate(known)}
    for move in known:  # grows while it runs
        for own in moves:
            both = tuple(own[s] for s in move)
            if both not in number:
                number[both] = len(known)
                known.append(both)
    compose = np.array([[number[tuple(b[s] for s in a)] for b in known] for a in known], np.int16)
    symbols = np.array([number[m] for m in moves], np.int16)
    starts = np.array([[step(s, symbol)[1] for symbol in range(9)] for s in range(8)])
    return compose, np.array(known, np.int8), symbols, starts


@cache
def class_table() -> np.ndarray:
    """LETTER, NUMBER, OTHER, GLUE (the space) or BLANK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER)
                         for i in range(sys.maxunicode + 1)), np.int8, sys.maxunicode + 1)
    table[[ord(c) for c in WHITE_SPACE]] = BLANK
    table[ord(" ")] = GLUE
    return table


def scan(moves: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all transitions up to and including each place.

    Blocks are scanned side by side, their totals in turn by the same rule, and
    each block is then composed with all that lies before it.
    """
    n = len(moves)
    if n <= 64:
        out = moves.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], moves[i]]
        return out
    width = min(256, int(n ** 0.5) + 1)
    rows = -(-n // width)
    table, size = compose.ravel(), len(compose)
    grid = np.zeros((width, rows), np.int32)
    grid.T.flat[:n] = moves
    for j in range(1, width):
        grid[j] = table[grid[j - 1] * size + grid[j]]
    before = scan(grid[-1, :-1].astype(np.int16), compose).astype(np.int32)
    grid[:, 1:] = table[before * size + grid[:, 1:]]
    return grid.T.ravel()[:n].astype(np.int16)


def symbols_of(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The symbol of every code point; ``breaks`` are places between texts."""
    kind = class_table()[points]
    kind[breaks] = BREAK
    after = np.append(kind[1:], np.int8(BREAK))
    visible = after <= OTHER
    symbol = kind.copy()
    symbol[(kind == GLUE) & ~visible] = BLANK
    symbol[(kind == BLANK) & visible] = LONE
    quotes = np.flatnonzero(points == ord("'"))
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    first, second = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = ((np.isin(first, [ord("r"), ord("v")]) & (second == ord("e")))
            | ((first == ord("l")) & (second == ord("l"))))
    symbol[quotes[short]] = SHORT_SUFFIX
    symbol[quotes[long]] = LONG_SUFFIX
    return symbol


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Places where a piece starts, breaks between texts included."""
    compose, known, numbers, starts = automaton()
    symbol = symbols_of(points, breaks)
    reached = known[scan(numbers[symbol], compose), CLOSED]
    before = np.concatenate([np.array([CLOSED], np.int8), reached[:-1]])
    return np.flatnonzero(starts[before, symbol])


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Joins the adjacent pair of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends = list(range(1, n + 1))  # end of the part that starts at a place; 0 once merged away
    previous = list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1)
            if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < n:
            previous[end] = start
            if (rank := ranks.get(piece[start:ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        left = previous[start]
        if left >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    out, start = [], 0
    while start < n:
        out.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return out


class MergedPieces(dict):
    """Text piece to its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode_texts(texts: list[str], pieces: MergedPieces) -> list[bytes]:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
    joined = "\n".join(texts)
    if not joined:
        return [b""] * len(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1  # place of the break after each text
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    starts = piece_starts(points, ends[:-1])
    of_text = np.searchsorted(starts, np.concatenate([[0], ends[:-1] + 1, [len(joined) + 1]]))
    bounds = [*starts.tolist(), len(joined)]
    get = pieces.__getitem__
    out = []
    for i, (first, last) in enumerate(zip(of_text.tolist(), of_text[1:].tolist())):
        own = bounds[first:last + 1]
        if i + 1 < len(texts):
            own = own[:-1]  # the last piece is the break itself
        out.append(b"".join(map(get, [joined[a:b] for a, b in zip(own, own[1:])])))
    return out


def decode_tokens(ids: np.ndarray, ends: np.ndarray, starts_in: np.ndarray,
                  vocabulary: np.ndarray, places: np.ndarray) -> bytes:
    """Bytes of all tokens, each laid down where the one before it ends."""
    lengths = np.diff(ends, prepend=0)
    source = np.repeat(starts_in[ids] - places, lengths)
    source += np.arange(len(source))
    return vocabulary[source].tobytes()


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every text; a null text is empty and has no tokens.

    ``vocabulary`` is the content of a rank file.  Returns ``doc_id``,
    ``n_tokens``, ``token_ids`` and ``token_ends`` (the byte at which each token
    ends), the last two packed as little-endian unsigned 32-bit integers.
    Repeated rows give repeated results.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary)
        pieces = MergedPieces(ranks)
        sizes = np.zeros(max(ranks.values(), default=0) + 1, np.uint32)
        sizes[list(ranks.values())] = list(map(len, ranks))
        for part in text_slices(batches):
            ids = encode_texts(part.column("text").to_pylist(), pieces)
            ends = [np.cumsum(sizes[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 binary_column(ids), binary_column(ends)],
                ["doc_id", "n_tokens", "token_ids", "token_ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, token_ids binary, token_ends binary")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` and ``token_ends`` stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary)
        tokens = np.frombuffer(b"".join(ranks), np.uint8)
        starts = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        starts[list(ranks.values())] = np.cumsum([0, *map(len, ranks)])[:-1]
        for part in text_slices(batches, "token_ids"):
            decoded = []
            for ids, ends in zip(part.column("token_ids"), part.column("token_ends")):
                ends = np.frombuffer(ends.as_buffer(), "<u4").astype(np.int64)
                places = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                decoded.append(decode_tokens(np.frombuffer(ids.as_buffer(), "<u4"), ends,
                                             starts, tokens, places))
            yield pa.RecordBatch.from_arrays([*part.columns, binary_column(decoded)],
                                             [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def read_vocabulary(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests show that both directions hold."""
    vocabulary = read_vocabulary()
    encoded = encode(read_table(spark, sf_dir, "documents"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
