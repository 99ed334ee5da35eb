"""Finds and redacts personal data.

Formats with fixed rules (mail and IP addresses, card and phone numbers) are
always found.  Generators of high recall propose further spans, which may
overlap: numbers with any grouping, and long tokens that hold digits.  Boosted
trees judge these by their format and by the text before them.  They learn from
spans that the fixed rules settle and from values that a text assigns to a
secret's name, in all texts.  Each kind's threshold is calibrated on all spans too:
each half of the texts is scored by trees that have only seen the other.  Where there is too little to learn from, only values with such a
name or the format of an access key count.  The trees are then written as one SQL expression, so that
every text is searched, judged and redacted in its own row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import let, read_table
from ledgerlens.session import ensure_checkpoint_dir

# Loops are possessive and begin where a run of characters does: the same matches
# as the plain patterns, in time that follows the length of any text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
KINDS = ("email", "ip", "card", "phone")

# Proposed spans, judged by the trees.
NUMBER = r"[0-9]++(?:[ .()-]{1,2}[0-9]++)*+"
TOKEN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
JUDGED = ("number", "secret")
MIN_DIGITS = 7

BEFORE = 24  # characters of context
SECRET_NAME = r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|auth|credential)\w*\s*[=:]\s*[\"']?$"
ACCESS_KEY = r"^AKIA[0-9A-Z]{16}$"  # a format that is always a secret
NUMBER_NAME = r"(?i)(?:phone|tel|mobile|card|account|iban|ssn|passport)\w*\W{0,4}$"

MIN_SPANS = 40  # fewer spans, or of one class only: no trees, the weak labels decide
PRECISION = 0.95
TREES, DEPTH = 8, 3

SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def occurrences(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their code points: start, end, value."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def places(found: Column) -> Column:
        steps = F.transform(F.split(text, pattern), lambda gap, i: F.length(gap) + F.coalesce(
            F.length(F.get(found, i - 1)), F.lit(0)))
        starts = F.aggregate(steps, F.array().cast("array<int>"), lambda done, step: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + step)))
        return let(starts, lambda at: F.transform(found, lambda value, i: F.struct(
            F.get(at, i).alias("start"), (F.get(at, i) + F.length(value)).alias("end"),
            value.alias("value"))))

    return let(values, lambda found: F.when(F.size(found) > 0, places(found)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    reverse = F.reverse(number)
    doubled = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: let(
        F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def settled(text: Column) -> Column:
    """Spans of the four fixed kinds, by kind and then by start."""
    length = lambda value: F.length(digits(value))
    rules = {
        "email": (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        "ip": (IP, text.rlike("[0-9]"), lambda m: m["value"].rlike(IP_PARTS)),
        "card": (CARD, text.rlike("[0-9]"), lambda m: F.when(
            length(m["value"]).between(13, 19), luhn(digits(m["value"]))).otherwise(False)),
        "phone": (PHONE, text.contains("+"), lambda m: length(m["value"]).between(9, 15)),
    }

    def spans(kind: str) -> Column:
        pattern, possible, right = rules[kind]
        found = F.filter(F.when(possible, occurrences(text, pattern)), right)
        return F.coalesce(F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].cast("bigint").alias("start"),
            m["end"].cast("bigint").alias("end"))), F.array().cast(SPAN))

    return F.concat(*[spans(kind) for kind in KINDS])


def traits(text: Column, match: Column, secret: bool) -> dict[str, Column]:
    """Format and context of a proposed span."""
    value = match["value"]
    before = F.substring(text, F.greatest(match["start"] - BEFORE, F.lit(0)) + 1,
                         F.least(match["start"], F.lit(BEFORE)))
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    return {
        "secret": F.lit(float(secret)),
        "length": F.length(value).cast("double"),
        "digits": count("[^0-9]+"),
        "capitals": count("[^A-Z]+"),
        "hex_only": value.rlike("^[0-9a-f]+$").cast("double"),
        "groups": count("[0-9A-Za-z]+"),
        "plus": before.endswith("+").cast("double"),
        "named": before.rlike(SECRET_NAME if secret else NUMBER_NAME).cast("double"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
    }


def proposals(text: Column, base: Column) -> Column:
    """Proposed spans with their traits, and what the fixed rules say of them.

    ``label`` is 1 where a fixed rule covers the span, its format is that of an
    access key or a secret's name stands before it, else 0; ``known`` marks spans inside those of a fixed rule.
    """

    def described(kind: str, pattern: str) -> Column:
        secret = kind == "secret"
        found = F.filter(F.when(text.rlike("[0-9]"), occurrences(text, pattern)),
                         lambda m: F.lit(True) if secret else F.length(digits(m["value"])) >= MIN_DIGITS)

        def one(m: Column) -> Column:
            known = F.exists(base, lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
            own = traits(text, m, secret)
            return F.struct(F.lit(kind).alias("kind"), m["start"].cast("bigint").alias("start"),
                            m["end"].cast("bigint").alias("end"), known.alias("known"),
                            (known | (own["named"] > 0) | m["value"].rlike(ACCESS_KEY)).cast("double").alias("label"),
                            F.struct(*[c.alias(n) for n, c in own.items()]).alias("traits"))

        return F.transform(found, one)

    return F.concat(*[F.coalesce(described(k, p), F.array()) for k, p in zip(JUDGED, (NUMBER, TOKEN))])


def tree_value(node, names: list[str], own: Column) -> Column:
    """A decision tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    return F.when(own[names[node.split().featureIndex()]] <= node.split().threshold(),
                  tree_value(node.leftChild(), names, own)).otherwise(
                      tree_value(node.rightChild(), names, own))


class Judge:
    """Boosted trees with a threshold for each kind of proposed span.

    Kinds without a threshold, and all kinds without trees, go by the weak labels.
    """

    def __init__(self, model=None, names=(), thresholds=None):
        self.model, self.names, self.thresholds = model, list(names), thresholds or {}

    def accepts(self, span: Column) -> Column:
        labelled = span["label"] > 0
        if self.model is None:
            return labelled
        margin = sum(tree_value(tree._java_obj.rootNode(), self.names, span["traits"]) * float(weight)
                     for tree, weight in zip(self.model.trees, self.model.treeWeights))
        limit = F.lit(None).cast("double")
        for kind, threshold in self.thresholds.items():
            limit = F.when(span["kind"] == kind, threshold).otherwise(limit)
        return F.coalesce(1 / (1 + F.exp(-2 * margin)) >= limit, labelled)


def learn(spans: DataFrame) -> Judge:
    """Fits the trees and the thresholds on all spans of :func:`labelled_spans`.

    For the thresholds, trees fitted on one half of the texts score the other, and the
    other way round.  A threshold is the lowest score from which on ``PRECISION`` of the
    spans of a kind are right; a kind that never gets there has none.
    """
    names = [f.name for f in spans.schema["traits"].dataType]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
        spans.select("kind", "label", "half", "n", "traits.*"))
    sizes = vectors.groupBy("half", "label").agg(F.sum("n").alias("n")).collect()
    if len({r.label for r in sizes}) < 2 or sum(r.n for r in sizes) < MIN_SPANS:
        return Judge()
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="n")
    model = trees.fit(vectors)

    def scored(half: int) -> DataFrame:
        # Texts of one class only teach nothing about the others.
        apart = len({r.label for r in sizes if r.half != half}) == 2
        judge = trees.fit(vectors.where(F.col("half") != half)) if apart else model
        return judge.transform(vectors.where(F.col("half") == half)).select(
            "kind", "label", "n", vector_to_array("probability")[1].alias("score"))

    ranked = scored(0).union(scored(1)).groupBy("kind", "score").agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    cuts = (ranked.withColumn("precision", F.sum("right").over(above) / F.sum("n").over(above))
            .where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score")))
    return Judge(model, names, dict(cuts.collect()))


def labelled_spans(docs: DataFrame) -> DataFrame:
    """All proposed spans of all texts: ``n`` of each ``kind``, ``label`` and ``traits``.

    Spans that look the same to the trees share a row, so the table grows much slower
    than the texts.  ``half`` is 0 or 1, by a hash of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(text.alias("text")).where(F.col("text").rlike("[0-9]"))
            .withColumn("base", settled(F.col("text")))
            .select(F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"),
                    F.explode(proposals(F.col("text"), F.col("base"))).alias("span"))
            .groupBy("span.kind", "span.label", "half", "span.traits")
            .agg(F.count("*").cast("double").alias("n")))


def train(docs: DataFrame) -> Judge:
    """Learns from the proposed spans of all texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    return learn(labelled_spans(docs).checkpoint())


def find(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` with ``_base``, the spans of the fixed kinds, and ``_spans``, all of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    proposed = F.when(text.rlike("[0-9]"), F.transform(
        F.filter(proposals(text, F.col("_base")), lambda s: ~s["known"] & judge.accepts(s)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return docs.withColumn("_base", settled(text)).withColumn(
        "_spans", F.concat("_base", F.coalesce(proposed, F.array().cast(SPAN))))


def joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; a null text has none."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("bigint")
    return find(docs, train(docs)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined("_base").cast("binary"), 256).alias("base_sha256"),
        joined("_spans").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the first is named; no character of any of them stays.
    """
    text = F.col("text")
    ordered = F.sort_array(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(new, F.concat(
            state["done"], F.substring(text, (state["at"] + 1).cast("int"),
                                       (span["start"] - state["at"]).cast("int")),
            F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["done"]).alias("done"))

    whole = F.aggregate(ordered, empty, replace, lambda state: F.concat(
        state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    return find(docs, train(docs)).withColumn(
        "text", F.when(F.size("_spans") > 0, whole).otherwise(text)).select(*docs.columns)
