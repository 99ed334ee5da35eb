"""Phrase scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerlens.llm import collocations

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(len(words), i + 5) + 1):
                    counts[lang][tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    """Invented texts with common phrases, odd blanks and every kind of piece end."""
    draw = random.Random(3)
    words = ["a", "b", "Über", "über", "New", "york", "city", "x1", "-", "漢"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("en", "...")]
    for _ in range(300):
        parts = [draw.choice(["new york city", "as well AS the", *words]) + draw.choice([" "] * 8 + [", ", "\n", "\t ", "\x0b"])
                 for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(parts)))
    return rows


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, text, lang, "id") for i, (lang, text) in enumerate(rows)],
                                 "doc_id bigint, text string, lang string, id string")
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


def test_equals_plain_count(spark):
    rows = made_up_texts()
    rows += rows[:50]
    assert found(spark, rows, least=8, best=25) == expected(rows, 8, 25)


def test_products_beyond_64_bits(spark):
    rows = spark.createDataFrame(
        [(10 ** 13, 10 ** 14, [10 ** 13 + 7, 10 ** 13], [10 ** 13 + 9, 10 ** 13])],
        "n bigint, n_words bigint, heads array<bigint>, tails array<bigint>")
    cut = rows.select(collocations.lowest_cut(2).alias("cut")).first().cut
    assert cut.score == 1000 * 10 ** 13 * 10 ** 14 // ((10 ** 13 + 7) * (10 ** 13 + 9))


def test_dense_tiles_and_lists_count_alike():
    rng = np.random.default_rng(5)
    ids = np.sort(rng.integers(-2 ** 62, 2 ** 62, 3000))
    first, second = (ids[(rng.random(200_000) ** 4 * 3000).astype(int)] for _ in range(2))
    ranked = ids[:2000]
    frequent = collocations.Frequent(ranked, np.array([], int), np.array([], int))
    pairs = collocations.count_pairs(first, second, frequent)
    assert dict(zip(zip(*(x.tolist() for x in pairs[:2])), pairs[2].tolist())) == Counter(
        zip(first.tolist(), second.tolist()))
    assert len(pairs[0]) == len(set(zip(*(x.tolist() for x in pairs[:2]))))


def test_no_documents(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None)]) == []
