"""License scans by a positional index of rare words.

Every license notice is a template: a sequence of words, some phrases of which
must stand exactly.  The words of these phrases are counted over the corpus,
and each template is looked up by the two of them that the fewest documents
hold, so that common words such as "by" or "mit" start no search.  Every notice
holds all words of its phrases, so none is missed, however rare the others are.  An
occurrence of such a word, less its place in the template, is a place where the
notice would begin; there all words are compared by relative position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import let, plain_words, read_table

# Phrases that name a license, with its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices with the phrases that must stand exactly, and the label of the exact terms.
NOTICES = (
    ("licensed under the gnu general public license version 3",
     ("gnu general public license", "version 3"), "gpl-3.0"),
    ("licensed under the gnu general public license version 2",
     ("gnu general public license", "version 2"), "gpl-2.0"),
    ("licensed under the apache license version 2 0", ("apache license", "2 0"), "apache-2.0"),
    ("licensed under cc by nc 4 0", ("cc by nc", "4 0"), "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", ("cc by sa", "4 0"), "cc-by-sa-4.0"),
    ("gnu lesser general public license", ("lesser general public license",), "lgpl"),
    ("mozilla public license", ("mozilla public license",), "mpl"),
    ("released under the bsd license", ("bsd license",), "bsd"),
)
TEMPLATES = tuple((tuple(p.split()), (p,), label, True) for p, label in NAMES.items()) + tuple(
    (tuple(text.split()), phrases, label, False) for text, phrases, label in NOTICES)
LOOKED_UP = 2  # rare words of each template's exact phrases
MIN_AGREEMENT = 0.7  # of a template's words at their places
MATCH = "array<struct<label:string,named:boolean,start:bigint,agreement:double>>"


def rare_words(split: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """The words of each template's exact phrases that the fewest documents hold.

    Brings one count for each word of the phrases to the driver, a fixed number.
    """
    exact = {words: sorted(set(" ".join(phrases).split())) for words, phrases, *_ in TEMPLATES}
    known = sorted({word for own in exact.values() for word in own})
    held = F.array_distinct(F.filter("words", lambda w: w.isin(known)))
    counts = dict(split.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return {words: sorted(own, key=lambda w: (counts.get(w, 0), w))[:LOOKED_UP]
            for words, own in exact.items()}


def match_template(template: tuple, anchors: list[str], words: Column, hits: Column) -> Column:
    """Places in ``words`` where a template stands, begun from the hits of its rare words."""
    expected, phrases, label, named = template

    def starts_by(word: str, place: int) -> Column:
        own = F.filter(hits, lambda h: h["word"] == word)
        return F.transform(own, lambda h: h["at"] - place)

    starts = F.array_distinct(F.concat(*[
        starts_by(word, i) for i, word in enumerate(expected) if word in anchors]))

    def agreement(start: Column) -> Column:
        same = [F.coalesce(F.when(start + i >= 0, F.get(words, start + i)) == word, F.lit(False))
                for i, word in enumerate(expected)]
        exact = F.lit(True)
        for phrase in phrases:
            own = phrase.split()
            at = next(i for i in range(len(expected)) if list(expected[i:i + len(own)]) == own)
            for i in range(at, at + len(own)):
                exact = exact & same[i]
        share = sum(x.cast("int") for x in same) / F.lit(len(expected))
        return F.struct(F.lit(label).alias("label"), F.lit(named).alias("named"),
                        start.cast("bigint").alias("start"),
                        F.when(exact, share).otherwise(0.0).cast("double").alias("agreement"))

    return F.filter(F.transform(starts, agreement), lambda m: m["agreement"] >= MIN_AGREEMENT)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of every document.

    A match has its label, whether it is one of the ``NAMES``, the word at which
    it starts and the share of the template's words found at their places.
    Documents without a text have no matches; repeated rows are scanned each.
    """
    split = plain_words(docs)
    anchors = rare_words(split)
    looked_up = sorted({word for words in anchors.values() for word in words})
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(looked_up))
    matches = let(hits, lambda found: F.when(F.size(found) > 0, F.concat(*[
        match_template(t, anchors[t[0]], F.col("words"), found) for t in TEMPLATES])))
    return split.select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                        F.coalesce(matches, F.array()).cast(MATCH).alias("matches"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Named licenses, all labels and the best agreement for every document."""
    named = F.filter("matches", lambda m: m["named"])
    starts = F.transform(named, lambda m: m["start"])
    labels = lambda found: F.array_join(
        F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["agreement"])), F.lit(0.0))
        .alias("score"))
