"""License scans against a plain search for the named phrases."""

from __future__ import annotations

import re

from ledgerlens.llm import licenses

TEXTS = ["", None, "MIT License", "mit license mit-license, CC--BY x cc by", "mit license",
         "This is licensed under the Apache License, Version 2.0.", "apache licenses",
         "Licensed  under the GNU\nGeneral Public License, version 3", "cc", "by cc", "license mit",
         "licensed under a gnu general public license version 3 or so", "word " * 3000 + "apache license"]


def test_named_places(documents):
    rows = list(enumerate(TEXTS)) + [(2, "MIT License")]
    found = licenses.scan_licenses(documents(rows).withColumnRenamed("n_chars", "words")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[r.doc_id] or "").lower())
        expected = sorted((i, label) for name, label in licenses.NAMES.items()
                          for i in range(len(words)) if words[i:i + len(name.split())] == name.split())
        assert r.n_words == len(words)
        assert sorted((m.start, m.label) for m in r.matches if m.named) == expected, r.doc_id


def test_exact_terms(documents):
    labels = {r.doc_id: {m.label: m.agreement for m in r.matches}
              for r in licenses.scan_licenses(documents(list(enumerate(TEXTS)))).collect()}
    assert labels[5] == {"apache": 1.0, "apache-2.0": 1.0}
    assert labels[11]["gpl-3.0"] == 8 / 9  # one word differs
    assert licenses.scan_licenses(documents([])).count() == 0


def test_notices_without_their_rarest_words(documents):
    rows = [(1, "See the GNU General Public License, version 3."), (2, "See the Apache License, Version 2.0.")]
    labels = {r.doc_id: {m.label: m.agreement for m in r.matches}
              for r in licenses.scan_licenses(documents(rows)).collect()}
    assert labels == {1: {"gpl": 1.0, "gpl-3.0": 7 / 9}, 2: {"apache": 1.0, "apache-2.0": 6 / 8}}
