"""Near-duplicate components against all pairs, on texts made for the test."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import near_duplicates as n


def expected(rows, shingle):
    sets, place = {}, {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        size = min(shingle, len(words))
        sets[i], place[i] = set(zip(*[words[k:] for k in range(size)])), i
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    place[a] = place[b] = min(place[a], place[b])
    return {i: (len(sets[i]), place[i]) for i in sets}


@pytest.mark.parametrize("shingle", [2, 5])
def test_components(documents, monkeypatch, shingle):
    monkeypatch.setattr(n, "BLOCK", 7)
    chance = random.Random(shingle)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two three")]
    for base in range(3):
        text = [word() for _ in range(90)]
        for copy in range(22):
            own = list(text)
            for place in chance.sample(range(90), chance.randint(0, 14 // shingle + 1)):
                own[place] = word()
            rows.append((100 * base + 10 + copy, " ".join(own)))
    found = n.near_duplicates(documents(rows).withColumnRenamed("n_chars", "key"), shingle).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, shingle)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_stays(documents):
    frame = documents([(3, "a b c d e f"), (2, "A b c d e  f"), (9, "other"), (9, "other"), (1, None)])
    kept = n.keep_one_of_each(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 9, 9]
    assert n.keep_one_of_each(documents([])).count() == 0


def test_texts_that_share_an_id_are_judged_apart(documents):
    one, two, near = "a b c d e f", "p q r s t u v w x y z", "p q r s t u v w x y z z"
    rows = [(2, one), (3, one), (3, two), (4, near), (5, None), (5, "g h"), (None, "i j k"), (None, "i j k l m")]
    kept = n.keep_one_of_each(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(2, one), (3, two), *rows[4:]], key=str)
    found = {(r.doc_id, r.component_id, r.kept) for r in n.near_duplicates(documents(rows)).collect()}
    assert found == {(2, 2, True), (3, 2, False), (3, 3, True), (4, 3, False), (5, 5, True), (None, None, True)}
