"""Counts against a brute-force version, and verdicts on made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlens.llm import quality_outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeilnorst", k=chance.randint(2, 8))) for _ in range(n))


def test_counts_and_verdicts(documents):
    rows = [(i, prose(i, 20 + 7 * i)) for i in range(60)]
    junk = [(100, " ".join(w + "###" for w in prose(3, 80).split())), (101, prose(4, 90).upper())]
    odd = [(200, None), (201, ""), (202, " \n \n"), (203, "x " * 400), (204, "é ß\x1c 👍"),
           (205, "a b c d e f g h a b c d e f g h i"), (206, "one\none\n one\n\n"), (0, rows[0][1])]
    found = quality_outliers.judge(documents(rows + junk + odd).unionByName(
        documents([(300, prose(9, 30))], lang=None, source=None))).collect()
    texts = dict(rows + junk + odd + [(300, prose(9, 30))])
    assert len(found) == len(rows) + len(junk) + len(odd) + 1
    for r in found:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == brute_force(texts[r.doc_id]), r.doc_id
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert r.base_failed == failed
        assert r.kept == (r.doc_id < 100 or r.doc_id == 300), r


def test_rejected_documents_go_and_columns_stay(documents):
    frame = documents([(1, prose(1, 50)), (2, "short")]).withColumnRenamed("n_chars", "distance")
    kept = quality_outliers.keep_good(frame)
    assert kept.columns == frame.columns and [r.doc_id for r in kept.collect()] == [1]
    assert quality_outliers.keep_good(documents([])).count() == 0
