"""Main text of pages written for the test."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from ledgerlens.llm import page_text as p


@pytest.fixture(scope="module")
def model(spark):
    return p.train(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")))


def test_messages_match_enumeration():
    chance = np.random.default_rng(2)
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    scores, couplings = chance.normal(size=7), chance.normal(size=(2, 2, 2))
    kinds = np.array([0, 1, 0, 0, 1, 1, 0])
    total, sums = 0.0, np.zeros(7)
    for labels in itertools.product((0, 1), repeat=7):
        weight = np.exp(scores @ labels + sum(couplings[kinds[i], labels[a], labels[i]]
                                              for i, a in enumerate(parents) if a >= 0))
        total += weight
        sums += weight * np.array(labels)
    assert np.allclose(p.content(scores, couplings, parents, kinds)[0], sums / total)


def test_blocks_without_the_rest(model):
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><nav><a>Home</a></nav>
        <article><h1>A  head</h1><p>One &amp; <b>two</b>,<br>three<p>four &lt;tag&gt; &eacute;&#33;
        <form>Sign up</form><div class="comments"><p>First!</p></div><ul><li>five<li>six</ul><!-- no --></article>
        <aside>Side</aside><footer>End</footer>"""
    assert p.main_texts([page], *model) == ["A head\nOne & two, three\nfour <tag> é!\nfive\nsix"]


def test_svg_tags_that_close_themselves():
    page = """<p>a<svg viewBox="0 0 1 1"/>b<svg/>c<SVG aria-label='x > y' width=1 />d
        <svg width=1/>no</svg>e<svg><svg/>no</svg>f<svg class="open">no"""
    assert [text for _, text in p.Page(page).blocks] == ["abcd ef"]


def test_odd_pages(spark, model):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article>cut <b>off <a hre"), (3, "u", "<" * 5000),
            (4, "u", "<article>" + "<p>long text</p>" * 20000), (5, "u", "<!-- open <article>x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as text")
    found = {(r.page_id, r.text) for r in p.extract(pages, *model).collect()}
    assert {(1, ""), (2, ""), (3, "cut off"), (4, "\n".join(["long text"] * 20000)), (5, "")} <= found
    assert p.extract(pages.limit(0), *p.train(pages.limit(0))).count() == 0
