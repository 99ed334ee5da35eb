"""Activity features: counts, amount shares and distinct counts per category.

One ``groupBy(...).agg(...)`` computes every feature of a customer (or a
customer-month): a count and an amount sum per vocabulary type and per
merchant group and the two share denominators.
Each row is mapped once to its vocabulary positions, so the conditional
aggregates compare small integers.  Over all dates, Spark runs the aggregate
partially before the shuffle, so a customer holding a third of all rows costs
one small buffer per task, not one hot task.  By month, there are many more
keys with few rows each.  A buffer is far larger than a row, so the rows
themselves are dealt out, by customer and month, to as many tasks as their number
asks for.

Amounts are summed as exact integer cents.  Features are stored as arrays in vocabulary order (``type_counts``,
``type_shares``, ``mcc_counts``, ``mcc_shares``) and addressed by their
flat names, such as ``ttype_SALARY_count`` or ``mcc_nan_share``.

Semantics:

* A null type is left out of type counts, type shares and the distinct
  count; types outside the vocabulary count towards the share denominator
  and the distinct count but get no element.
* A null merchant group is a real bucket, ``nan``, in counts, shares and the
  distinct count; groups outside the vocabulary count towards the
  denominator and the distinct count only.
* A share is 0.0 for a category the customer never used; otherwise the
  category's amount sum over the denominator, null when that is 0.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.flows import (cents, cents_to_double, month_start, sum_cents_rounded,
                                         type_index_expr)
from ledgerlens.operators.flows import flow_sum_exprs
from ledgerlens.sources.vocab import Vocabulary

ACTIVITY_COLUMNS = ["type_counts", "type_shares", "mcc_counts", "mcc_shares",
                    "num_ttypes_seen", "num_mcc_groups_seen"]

ROWS_PER_TASK = 250_000  # each may be a customer's only one in a month, with a buffer of about 1 kB

_TIDX = "_type_pos"
_MIDX = "_mcc_pos"
_CENTS = "_cents"


def mcc_index_expr(vocab: Vocabulary, mcc_col: str = "mcc_group") -> Column:
    """1-based bucket position: vocabulary groups in order, then ``nan`` for null.

    Groups outside the vocabulary give null.
    """
    null_bucket = len(vocab.mcc_groups) + 1
    items = list(chain.from_iterable(
        (F.lit(g), F.lit(i + 1)) for i, g in enumerate(vocab.mcc_groups)))
    lookup = (F.try_element_at(F.create_map(*items), F.col(mcc_col)) if items
              else F.lit(None).cast("int"))
    return F.when(F.col(mcc_col).isNull(), F.lit(null_bucket)).otherwise(lookup)


def with_category_positions(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Adds each row's type position, merchant bucket position and amount in cents."""
    return tx.withColumns({_TIDX: type_index_expr(vocab), _MIDX: mcc_index_expr(vocab),
                           _CENTS: cents()})


def _outside_type() -> Column:
    return F.col(_TIDX).isNull() & F.col("transaction_type").isNotNull()


def _outside_mcc() -> Column:
    # The null group has a bucket, so a missing position means a group outside the vocabulary.
    return F.col(_MIDX).isNull()


def activity_agg_exprs(vocab: Vocabulary, outside_sets: bool = True) -> list[Column]:
    """Aggregate expressions over rows prepared by :func:`with_category_positions`.

    Per vocabulary type and merchant bucket a count and an exact sum of
    cents, plus the two share denominators.  With ``outside_sets`` the
    distinct values outside the vocabularies are collected too (they are
    rare); without, :func:`outside_vocabulary_counts` supplies their number.
    """
    amount = F.col(_CENTS)
    tpos, mpos = F.col(_TIDX), F.col(_MIDX)
    exprs: list[Column] = []
    for i in range(1, len(vocab.types) + 1):
        exprs.append(F.count_if(tpos == i).alias(f"_tc{i}"))
        exprs.append(sum_cents_rounded(F.when(tpos == i, amount)).alias(f"_ts{i}"))
    for j in range(1, len(vocab.mcc_groups) + 2):
        exprs.append(F.count_if(mpos == j).alias(f"_mc{j}"))
        exprs.append(sum_cents_rounded(F.when(mpos == j, amount)).alias(f"_ms{j}"))
    exprs += [
        sum_cents_rounded(F.when(F.col("transaction_type").isNotNull(), amount)).alias("_type_total"),
        sum_cents_rounded(amount).alias("_mcc_total"),
    ]
    if outside_sets:
        exprs += [
            F.collect_set(F.when(_outside_type(), F.col("transaction_type"))).alias("_odd_types"),
            F.collect_set(F.when(_outside_mcc(), F.col("mcc_group"))).alias("_odd_mcc"),
        ]
    return exprs


def outside_vocabulary_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the number of distinct type values and merchant groups outside the vocabularies.

    Only the rare rows holding such a value take part, so this is a small
    aggregate next to the main one.
    """
    odd = rows.where(_outside_type() | _outside_mcc())
    values = odd.select(*keys, F.inline(F.array(
        F.struct(F.lit("type").alias("_kind"),
                 F.when(_outside_type(), F.col("transaction_type")).alias("_value")),
        F.struct(F.lit("mcc").alias("_kind"),
                 F.when(_outside_mcc(), F.col("mcc_group").cast("string")).alias("_value")))))
    return (values.where(F.col("_value").isNotNull()).distinct()
            .groupBy(*keys).agg(F.count_if(F.col("_kind") == "type").alias("_n_odd_types"),
                                F.count_if(F.col("_kind") == "mcc").alias("_n_odd_mcc")))


def _share(count: Column, total_sum: Column, denominator: Column) -> Column:
    zero = F.lit(0.0)
    return (F.when(count == 0, F.lit(0.0))
            .otherwise(F.try_divide(cents_to_double(F.coalesce(total_sum, zero)),
                                    cents_to_double(F.coalesce(denominator, zero)))))


def activity_output_exprs(vocab: Vocabulary, odd_types: Column | None = None,
                          odd_mcc: Column | None = None) -> list[Column]:
    """Turns the aggregate buffers into the array feature columns.

    Distinct counts are the vocabulary entries with a non-zero count plus
    the distinct values outside the vocabulary: from the collected sets by
    default, or from the given columns.
    """
    n_types, n_mcc = len(vocab.types), len(vocab.mcc_groups) + 1
    type_total, mcc_total = F.col("_type_total"), F.col("_mcc_total")
    odd_types = F.size("_odd_types") if odd_types is None else odd_types
    odd_mcc = F.size("_odd_mcc") if odd_mcc is None else odd_mcc

    def arr(items, element_type):
        return F.array(*items) if items else F.array().cast(f"array<{element_type}>")

    def present(names):
        return sum((F.when(F.col(n) > 0, F.lit(1)).otherwise(F.lit(0)) for n in names),
                   F.lit(0))

    type_counts = [f"_tc{i}" for i in range(1, n_types + 1)]
    mcc_counts = [f"_mc{j}" for j in range(1, n_mcc + 1)]
    return [
        arr([F.col(c) for c in type_counts], "bigint").alias("type_counts"),
        arr([_share(F.col(f"_tc{i}"), F.col(f"_ts{i}"), type_total)
             for i in range(1, n_types + 1)], "double").alias("type_shares"),
        arr([F.col(c) for c in mcc_counts], "bigint").alias("mcc_counts"),
        arr([_share(F.col(f"_mc{j}"), F.col(f"_ms{j}"), mcc_total)
             for j in range(1, n_mcc + 1)], "double").alias("mcc_shares"),
        (present(type_counts) + odd_types).cast("bigint").alias("num_ttypes_seen"),
        (present(mcc_counts) + odd_mcc).cast("bigint").alias("num_mcc_groups_seen"),
    ]


def dealt_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` by ``keys``, in parts of about ``ROWS_PER_TASK`` however many there are."""
    parts = max(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, *keys)


def activity_features(tx: DataFrame, vocab: Vocabulary, monthly: bool = False,
                      with_flows: bool = False) -> DataFrame:
    """Activity features per customer, or per customer and month with ``monthly``.

    Rows without a customer are dropped; with ``monthly``, rows without a
    date too.  ``with_flows`` adds the exact flow sums in cents ``in_cents``
    and ``out_cents`` from the same aggregate, so features and targets share
    one scan and one shuffle.

    The main aggregate holds only counts and integer sums, so it runs as a
    code-generated hash aggregate; the distinct values outside the
    vocabularies come from a second aggregate over the few rows that hold
    one, joined back by key.
    """
    rows = tx.where(F.col("user_id").isNotNull())
    if monthly:
        rows = rows.where(F.col("transaction_date").isNotNull())
    rows = with_category_positions(rows, vocab)
    if monthly:
        rows = rows.withColumn("month_year", month_start())
    key_names = ["user_id"] + (["month_year"] if monthly else [])
    aggs = activity_agg_exprs(vocab, outside_sets=False) + (flow_sum_exprs(vocab) if with_flows
                                                            else [])
    main = (dealt_out(rows, key_names) if monthly else rows).groupBy(*key_names).agg(*aggs)
    joined = main.join(outside_vocabulary_counts(rows, key_names), key_names, "left")
    zero = F.lit(0).cast("bigint")
    extra = ["in_cents", "out_cents"] if with_flows else []
    return joined.select(*key_names, *activity_output_exprs(
        vocab, F.coalesce("_n_odd_types", zero), F.coalesce("_n_odd_mcc", zero)), *extra)


def monthly_activity_features(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    return activity_features(tx, vocab, monthly=True)


def _expand(features: DataFrame, array_col: str, names: list[str], keys: list[str]) -> DataFrame:
    return features.select(*keys, *[F.col(array_col)[i].alias(n) for i, n in enumerate(names)])


def type_counts(features: DataFrame, vocab: Vocabulary, keys=("user_id",)) -> DataFrame:
    """``ttype_<type>_count`` columns in vocabulary order."""
    return _expand(features, "type_counts", vocab.type_count_names(), list(keys))


def type_shares(features: DataFrame, vocab: Vocabulary, keys=("user_id",)) -> DataFrame:
    """``ttype_<type>_share`` columns in vocabulary order."""
    return _expand(features, "type_shares", vocab.type_share_names(), list(keys))


def mcc_counts(features: DataFrame, vocab: Vocabulary, keys=("user_id",)) -> DataFrame:
    """``mcc_<g>_count`` columns, groups in order then ``nan``."""
    return _expand(features, "mcc_counts", vocab.mcc_count_names(), list(keys))


def mcc_shares(features: DataFrame, vocab: Vocabulary, keys=("user_id",)) -> DataFrame:
    """``mcc_<g>_share`` columns, groups in order then ``nan``."""
    return _expand(features, "mcc_shares", vocab.mcc_share_names(), list(keys))


def feature_locations(vocab: Vocabulary) -> dict[str, tuple[str, int]]:
    """Flat feature name -> (array column, 0-based element)."""
    loc: dict[str, tuple[str, int]] = {}
    for col, names in (("type_counts", vocab.type_count_names()),
                       ("type_shares", vocab.type_share_names()),
                       ("mcc_counts", vocab.mcc_count_names()),
                       ("mcc_shares", vocab.mcc_share_names())):
        for i, n in enumerate(names):
            loc[n] = (col, i)
    return loc


def feature_value(name: str, vocab: Vocabulary, columns: list[str]) -> Column | None:
    """The value a feature name addresses in a feature row, or None if it names none.

    Array features are addressed by their flat names; any other name is a
    column of that name.
    """
    loc = feature_locations(vocab)
    if name in loc:
        col, i = loc[name]
        return F.col(col)[i] if col in columns else None
    if name in columns:
        return F.col(f"`{name}`")
    return None


def flat_features(features: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All array features as named scalar columns, other columns unchanged."""
    out = []
    for c in features.columns:
        if c in ("type_counts", "type_shares", "mcc_counts", "mcc_shares"):
            names = {"type_counts": vocab.type_count_names(),
                     "type_shares": vocab.type_share_names(),
                     "mcc_counts": vocab.mcc_count_names(),
                     "mcc_shares": vocab.mcc_share_names()}[c]
            out += [F.col(c)[i].alias(n) for i, n in enumerate(names)]
        else:
            out.append(F.col(f"`{c}`"))
    return features.select(*out)


_ACTIVITY_SQL_TEMPLATE = """
WITH tx AS (
  SELECT user_id, {month} AS month_year, transaction_type, mcc_group, amount_internal_currency AS amt
  FROM bank_transactions WHERE user_id IS NOT NULL {date_filter}
), tv AS (SELECT DISTINCT type_id, type FROM transaction_types),
mv AS (SELECT mcc_group, mcc_group AS ord FROM (SELECT DISTINCT mcc_group FROM mcc_groups)
       UNION ALL SELECT NULL, 1000000000),
k AS (
  SELECT user_id, month_year,
         SUM(amt) FILTER (WHERE transaction_type IS NOT NULL) AS type_total,
         SUM(amt) AS mcc_total,
         COUNT(DISTINCT transaction_type) AS n_types,
         COUNT(DISTINCT mcc_group) + MAX(CASE WHEN mcc_group IS NULL THEN 1 ELSE 0 END) AS n_mcc
  FROM tx GROUP BY ALL
), tc AS (
  SELECT user_id, month_year, transaction_type, COUNT(*) AS n, SUM(amt) AS s FROM tx GROUP BY ALL
), mc AS (
  SELECT user_id, month_year, mcc_group, COUNT(*) AS n, SUM(amt) AS s FROM tx GROUP BY ALL
), t_arr AS (
  SELECT k.user_id, k.month_year,
    list(COALESCE(tc.n, 0)::BIGINT ORDER BY tv.type_id) AS type_counts,
    list(CASE WHEN tc.n IS NULL THEN 0.0
              ELSE CAST(COALESCE(tc.s, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(k.type_total, 0) AS DOUBLE), 0) END
         ORDER BY tv.type_id) AS type_shares
  FROM k CROSS JOIN tv
  LEFT JOIN tc ON tc.user_id = k.user_id AND tc.month_year IS NOT DISTINCT FROM k.month_year
              AND tc.transaction_type = tv.type
  GROUP BY k.user_id, k.month_year
), m_arr AS (
  SELECT k.user_id, k.month_year,
    list(COALESCE(mc.n, 0)::BIGINT ORDER BY mv.ord) AS mcc_counts,
    list(CASE WHEN mc.n IS NULL THEN 0.0
              ELSE CAST(COALESCE(mc.s, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(k.mcc_total, 0) AS DOUBLE), 0) END
         ORDER BY mv.ord) AS mcc_shares
  FROM k CROSS JOIN mv
  LEFT JOIN mc ON mc.user_id = k.user_id AND mc.month_year IS NOT DISTINCT FROM k.month_year
              AND mc.mcc_group IS NOT DISTINCT FROM mv.mcc_group
  GROUP BY k.user_id, k.month_year
)
SELECT k.user_id, {month_out} t_arr.type_counts, t_arr.type_shares, m_arr.mcc_counts, m_arr.mcc_shares,
       k.n_types::BIGINT AS num_ttypes_seen, k.n_mcc::BIGINT AS num_mcc_groups_seen
FROM k
JOIN t_arr ON t_arr.user_id = k.user_id AND t_arr.month_year IS NOT DISTINCT FROM k.month_year
JOIN m_arr ON m_arr.user_id = k.user_id AND m_arr.month_year IS NOT DISTINCT FROM k.month_year
"""

# Activity feature arrays per customer over all dates.
ACTIVITY_FEATURES_SQL = _ACTIVITY_SQL_TEMPLATE.format(
    month="CAST(NULL AS DATE)", date_filter="", month_out="")

# Activity feature arrays per customer and calendar month.
MONTHLY_ACTIVITY_FEATURES_SQL = _ACTIVITY_SQL_TEMPLATE.format(
    month="CAST(date_trunc('month', transaction_date) AS DATE)",
    date_filter="AND transaction_date IS NOT NULL", month_out="k.month_year,")

# Distinct transaction type values per customer.
DISTINCT_TYPES_SEEN_SQL = ("SELECT user_id, num_ttypes_seen FROM (" + ACTIVITY_FEATURES_SQL + ")")

# Distinct merchant groups per customer, a missing group counting as one.
DISTINCT_MCC_SEEN_SQL = ("SELECT user_id, num_mcc_groups_seen FROM (" + ACTIVITY_FEATURES_SQL + ")")
