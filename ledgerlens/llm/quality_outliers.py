"""Quality rules: fixed limits, and robust outliers of each language and source.

Per text, simple counts are turned into a vector of shares.  For every language
and source the minimum covariance determinant gives a centre and covariance
that junk cannot pull along: the three quarters of rows nearest to the centre
are found again and again from the estimate of the last step.  Texts far from
the centre, by Mahalanobis distance, are rejected.  All of it is built from SQL
functions; groups meet only as sums and quantile sketches, so a source that
holds most rows is no heavier than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import let, read_table
from ledgerlens.session import ensure_checkpoint_dir, run_folder

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words that count as repeated when they occur again

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

SHARE = 0.75  # of a group's rows that estimate its centre and covariance
STEPS = 3
BROADCAST_GROUPS = 50_000  # of about 200 bytes
# The inner SHARE of a normal distribution in four dimensions is this much too narrow.
CONSISTENCY = 1.487
# Smallest standard deviation of each feature: differences below a few of these never count.
FEATURES = {"word_length": 0.12, "symbols": 0.05, "repeats": 0.08, "capitals": 0.05}
MAX_DISTANCE = 25.0  # squared: five standard deviations
GROUP = ("_lang", "_source")


def repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more, the first one included."""
    size = F.size(words)
    windows = F.when(size > WINDOW, F.transform(
        F.sequence(F.lit(1), size - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))))

    def places(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                         lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda i: F.get(ordered, i)["i"]))

    def covered(found: Column) -> Column:
        widths = F.transform(found, lambda p, j: F.coalesce(
            F.least(F.lit(WINDOW), F.get(found, j + 1) - p), F.lit(WINDOW)))
        return F.aggregate(widths, F.lit(0), lambda total, w: total + w)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(let(ordered, places), covered))

    return F.coalesce(let(windows, count), F.lit(0)).cast("bigint")


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each text, by ``doc_id``, ``lang`` and ``source``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias(GROUP[0]),
        F.coalesce("source", F.lit("")).alias(GROUP[1]), text.alias("text"),
        F.filter(F.split(text, f"{BLANK}+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.select(
        "doc_id", *GROUP,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", f"{SYMBOLS}+", "")))
        .cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", "")))
        .cast("bigint").alias("n_capitals"))


def features(counts: DataFrame) -> DataFrame:
    """The vector of each text, transformed so that a usual source looks normal."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumns({
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeats": F.col("n_repeat_words") / words,
        "capitals": F.sqrt(F.col("n_capitals") / chars)})


def estimate(rows: DataFrame, scale: float) -> DataFrame:
    """Centre of each group and the Cholesky factor of its covariance."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    out = rows.groupBy(*GROUP).agg(
        *[F.avg(a).alias(f"m_{a}") for a in names],
        *[F.avg(F.col(a) * F.col(b)).alias(f"c_{a}_{b}") for a, b in pairs])
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = scale * (F.col(f"c_{a}_{b}") - F.col(f"m_{a}") * F.col(f"m_{b}"))
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            if a == b:
                rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + FEATURES[a] ** 2)
            else:
                rest = rest / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", rest)
    return out.drop(*[f"c_{a}_{b}" for a, b in pairs])


def of_groups(groups: DataFrame) -> DataFrame:
    """One row a group, computed once; sent to all executors if the groups are few.

    Then rows need no shuffle to meet their group, however many it has.
    """
    groups = groups.checkpoint()
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance to the centre of the group."""
    out, names, total = rows.join(groups, list(GROUP)), list(FEATURES), F.lit(0.0)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        out = out.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
        total = total + F.col(f"y_{a}") ** 2
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def outlier_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with their distance by minimum covariance determinant estimates.

    The first centre is the median of each feature, with the smallest standard
    deviations; every further step estimates from the nearest ``SHARE`` of rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = list(FEATURES)
    groups = of_groups(rows.groupBy(*GROUP).agg(
        *[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in names],
        *[F.lit(FEATURES[a] if a == b else 0.0).alias(f"l_{a}_{b}")
          for i, a in enumerate(names) for b in names[:i + 1]]))
    for _ in range(STEPS):
        near = distances(rows, groups)
        limits = of_groups(near.groupBy(*GROUP).agg(
            F.percentile_approx("distance", SHARE).alias("_limit")))
        inner = near.join(limits, list(GROUP)).where("distance <= _limit")
        groups = of_groups(estimate(inner, CONSISTENCY))
    return distances(rows, groups)


def judge(docs: DataFrame) -> DataFrame:
    """Counts of each document with ``base_failed`` and ``kept``.

    Texts with fewer than ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT`` of
    repeated words fail outright and take no part in the estimates.  Rows that
    repeat count as often as they occur.  A null language or source is a group
    with the empty one.
    """
    folder = run_folder(docs.sparkSession, "text-counts")
    features(text_counts(docs)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    passed = outlier_distances(rows.where("not base_failed"))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn(
        "kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    rejected = judge(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
