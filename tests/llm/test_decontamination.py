"""Passages of benchmark items in made-up documents."""

from __future__ import annotations

import random
from collections import Counter

from ledgerlens.llm import decontamination as d


def words(seed, n):
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefghij", k=5)) for _ in range(n)]


def test_finds_whole_and_changed_passages(spark, documents):
    items = [(i, " ".join(words(i, 30 + i))) for i in range(5)] + [(8, None), (9, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = words(1, 31)
    changed[2] = "other"
    rows = [(1, " ".join(words(50, 40) + words(0, 30) + words(51, 10))),
            (2, ", ".join(words(2, 32)).upper()), (3, " ".join(words(52, 7) + changed)),
            (4, " ".join(words(3, 33)[:15])), (5, " ".join(words(53, 400))), (6, None), (7, ""),
            (1, "repeated row"), (10, "too short"), (11, " ".join(words(4, 34) * 3))]
    found = {(r.doc_id, r.item_id): r for r in d.find_passages(documents(rows), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 2), (3, 1), (11, 4)}
    assert found[1, 0].first_word == 40 and found[1, 0].similarity == 1
    assert found[11, 4].first_word == 0 and 0.8 <= found[3, 1].similarity < 1
    clean = d.drop_contaminated(documents(rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7, 10]
    assert d.find_passages(documents([]), benchmark).count() == 0
    assert d.find_passages(documents(rows), benchmark.limit(0)).count() == 0


def test_texts_are_not_shuffled(spark, documents):
    items = spark.createDataFrame([(0, " ".join(words(0, 30)))], "item_id bigint, text string")
    docs = documents([(i, " ".join(words(i, 40))) for i in range(20)])
    plan = d.drop_contaminated(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert d.drop_contaminated(docs, items).count() == 19


def best_of_all_windows(text, item):
    runs = lambda part: Counter(tuple(part[i:i + d.SHINGLE]) for i in range(len(part) - d.SHINGLE + 1))
    own, best = runs(item), 0
    for start in range(len(text) - d.SHINGLE + 1):
        found = runs(text[start:start + len(item)])
        best = max(best, (own & found).total() / (own | found).total())
    return best


def test_best_window_of_all(spark, documents):
    items, rows = {}, {}
    for i, (n, ends, inserted) in enumerate([(59, 1, 2), (120, 3, 6), (80, 0, 3), (80, 2, 0), (60, 1, 3), (90, 2, 4)]):
        items[i] = words(i, n)
        part = words(60 + i, ends) + items[i][ends:n - ends] + words(70 + i, ends)
        part[n // 2:n // 2] = words(80 + i, inserted)
        rows[i] = words(90 + i, 20) * (i != 2) + part + words(100 + i, 20) * (i != 3)
    items[6] = words(6, 70)
    rows[6] = items[6][30:] + items[6][:30]  # the halves have changed places
    expected = {(i, j): best for i in rows for j in items
                if (best := best_of_all_windows(rows[i], items[j])) >= d.MIN_SIMILARITY}
    assert {(0, 0), (1, 1), (6, 6)} <= set(expected)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id bigint, text string")
    found = d.find_passages(documents([(i, " ".join(x)) for i, x in rows.items()]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == expected


def test_blocks_find_all_fingerprints_in_the_radius():
    chance = random.Random(5)
    masks = set(d.near_values())
    for _ in range(2000):
        flips = sum(1 << i for i in chance.sample(range(d.BITS), d.RADIUS))
        assert any(flips >> (i * d.BLOCK_BITS) & 255 in masks for i in range(d.BLOCKS))
