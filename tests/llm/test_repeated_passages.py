"""Removed bytes against a search for every window."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import repeated_passages as r


def expected(rows):
    first, out = {}, []
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return sorted(out)


@pytest.mark.parametrize("alike", [0, 3, 20_000])
def test_against_all_windows(documents, monkeypatch, alike):
    monkeypatch.setattr(r, "MOST_ALIKE", alike)  # from all digits spread to none
    monkeypatch.setattr(r, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(r, "BUCKET_BYTES", 9000)
    chance = random.Random(4)
    piece = lambda n: "".join(chance.choices("abcdé fg", k=n))
    shared = [piece(n) for n in (40, 49, 50, 51, 60, 90, 300)]
    rows = [(i, "".join(x for _ in range(4) for x in (piece(chance.randint(0, 80)), chance.choice(shared))))
            for i in range(80)]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "b" + "a" * 60), (204, rows[3][1]), (204, rows[3][1]),
             (205, "ab" * 700), (-5, rows[9][1][:200]), (206, piece(20))]
    found = r.remove_repeated(documents(rows).withColumnRenamed("n_chars", "block")).collect()
    assert sorted((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in found) == expected(rows)


def test_empty_table(documents):
    assert r.remove_repeated(documents([])).count() == 0
