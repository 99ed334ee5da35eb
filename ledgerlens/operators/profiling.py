"""Column profiles of a table: types, missing and distinct counts, summaries.

Every statistic is a grouped aggregate.  The profile turns each row into
one (column position, value as text) pair per column and counts the pairs,
so distinct counts and most frequent values of all columns come from one
partially aggregated shuffle; no column's values are ever gathered in one
task.  Numeric quartiles come from :func:`exact_quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.flows import (
    INFLOW_DIRECTION, OUTFLOW_DIRECTION, cents, cents_sum_as_double, direction_expr, type_index_expr,
)
from ledgerlens.functions.stats import exact_quantiles, quantile_columns
from ledgerlens.sources.vocab import Vocabulary

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
HISTOGRAM_BINS = 20

# Column types, non-null counts and row count of the transaction feed.
COLUMN_INFO_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n_rows, COUNT(row_idx) AS c0, COUNT(user_id) AS c1, COUNT(transaction_date) AS c2,
         COUNT(booked_at) AS c3, COUNT(transaction_type) AS c4, COUNT(mcc_group) AS c5,
         COUNT(amount_internal_currency) AS c6, COUNT(direction) AS c7, COUNT(booking_text) AS c8
  FROM bank_transactions
)
SELECT * FROM (
  SELECT 'row_idx' AS "column", 0 AS position, 'bigint' AS data_type, c0 AS non_null, n_rows FROM c
  UNION ALL SELECT 'user_id', 1, 'bigint', c1, n_rows FROM c
  UNION ALL SELECT 'transaction_date', 2, 'date', c2, n_rows FROM c
  UNION ALL SELECT 'booked_at', 3, 'timestamp', c3, n_rows FROM c
  UNION ALL SELECT 'transaction_type', 4, 'string', c4, n_rows FROM c
  UNION ALL SELECT 'mcc_group', 5, 'int', c5, n_rows FROM c
  UNION ALL SELECT 'amount_internal_currency', 6, 'decimal(18,2)', c6, n_rows FROM c
  UNION ALL SELECT 'direction', 7, 'string', c7, n_rows FROM c
  UNION ALL SELECT 'booking_text', 8, 'string', c8, n_rows FROM c
)
"""

# Profile of every column of the transaction feed.
PROFILE_TABLE_SQL = """
WITH t AS (SELECT * FROM bank_transactions),
long AS (
  SELECT 'row_idx' AS "column", CAST(row_idx AS VARCHAR) AS v, CAST(row_idx AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), CAST(user_id AS DOUBLE) FROM t
  UNION ALL SELECT 'transaction_date', strftime(transaction_date, '%Y-%m-%d'), NULL FROM t
  UNION ALL SELECT 'booked_at', strftime(booked_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), NULL FROM t
  UNION ALL SELECT 'transaction_type', transaction_type, NULL FROM t
  UNION ALL SELECT 'mcc_group', CAST(mcc_group AS VARCHAR), CAST(mcc_group AS DOUBLE) FROM t
  UNION ALL SELECT 'amount_internal_currency', CAST(amount_internal_currency AS VARCHAR),
                   CAST(amount_internal_currency AS DOUBLE) FROM t
  UNION ALL SELECT 'direction', direction, NULL FROM t
  UNION ALL SELECT 'booking_text', booking_text, NULL FROM t
), freq AS (
  SELECT "column", v, COUNT(*) AS cnt FROM long WHERE v IS NOT NULL GROUP BY "column", v
), top AS (
  SELECT "column", arg_min(v, (-cnt, v)) AS top_value, MAX(cnt) AS top_count, COUNT(*) AS n_distinct
  FROM freq GROUP BY "column"
), stats AS (
  SELECT "column", COUNT(*) AS n_rows, COUNT(*) - COUNT(v) AS n_missing, AVG(x) AS mean,
         STDDEV_SAMP(x) AS std, MIN(x) AS min, quantile_cont(x, 0.25) AS p25,
         quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
  FROM long GROUP BY "column"
), dup AS (
  SELECT (SELECT COUNT(*) FROM t) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t)) AS n_duplicate_rows
)
SELECT s."column", s.n_rows::BIGINT AS n_rows, s.n_missing::BIGINT AS n_missing,
       COALESCE(top.n_distinct, 0)::BIGINT AS n_distinct, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max,
       top.top_value, top.top_count::BIGINT AS top_count, dup.n_duplicate_rows::BIGINT AS n_duplicate_rows
FROM stats s LEFT JOIN top USING ("column") CROSS JOIN dup
"""


# Booking delay per transaction month.
BOOKING_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_year,
         datediff('day', transaction_date, CAST(booked_at AT TIME ZONE 'UTC' AS DATE)) AS delay
  FROM bank_transactions WHERE transaction_date IS NOT NULL AND booked_at IS NOT NULL
)
SELECT month_year, COUNT(*)::BIGINT AS n_rows,
       COUNT(*) FILTER (WHERE delay > 3)::BIGINT AS n_late,
       CAST(COUNT(*) FILTER (WHERE delay > 3) AS DOUBLE) / COUNT(*) AS late_share,
       quantile_cont(delay, 0.5) AS p50_delay_days, quantile_cont(delay, 0.95) AS p95_delay_days,
       MAX(delay)::BIGINT AS max_delay_days
FROM d GROUP BY month_year
"""

LATE_AFTER_DAYS = 3


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def value_text(field: T.StructField) -> Column:
    """A column's values as text: integers in digits, decimals with their scale,
    dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss in UTC, strings unchanged."""
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_info(df: DataFrame) -> DataFrame:
    """(column, position, data_type, non_null, n_rows), one row per column, one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"), F.col("_n").alias("n_rows"))
        for i, f in enumerate(fields)])))


def _long_values(df: DataFrame) -> DataFrame:
    """(pos, text, num, value): one row per input row and column; ``value`` keeps parts of seconds."""
    structs = []
    for i, f in enumerate(df.schema.fields):
        num = F.col(f"`{f.name}`").cast("double") if is_numeric(f.dataType) else F.lit(None).cast("double")
        structs.append(F.struct(F.lit(i).alias("pos"), value_text(f).alias("text"), num.alias("num"),
                                F.col(f"`{f.name}`").cast("string").alias("value")))
    return df.select(F.inline(F.array(*structs)))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: counts, numeric summaries, most frequent value, duplicates.

    The most frequent value is compared as text and ties go to the smallest
    text.  ``n_duplicate_rows`` is the row count minus the number of
    distinct whole rows; repeated rows meet in one partially aggregated
    shuffle however many copies there are.
    """
    fields = df.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    long = _long_values(df)
    # Most values are their text; only the others need a place of their own in the key.
    freq = (long.where(F.col("text").isNotNull())
            .groupBy("pos", "text", F.nullif("value", "text").alias("value"))
            .agg(F.count(F.lit(1)).alias("cnt")).groupBy("pos", "text")
            .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("values")))
    top = freq.groupBy("pos").agg(
        F.sum("values").alias("n_distinct"),
        F.min_by("text", F.struct((-F.col("cnt")).alias("k"), F.col("text").alias("t")))
        .alias("top_value"),
        F.max("cnt").alias("top_count"))
    basic = long.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count("text")).alias("n_missing"),
        F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    numeric = long.where(F.col("num").isNotNull()).select("pos", "num")
    quart = quantile_columns(exact_quantiles(numeric, ["pos"], "num", (0.25, 0.5, 0.75)),
                             ["pos"], ("p25", "p50", "p75"))
    n_rows = F.count(F.lit(1))
    dups = (df.groupBy(*[F.col(f"`{f.name}`") for f in fields]).agg(n_rows.alias("_k"))
            .agg(F.sum("_k").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            .select((F.coalesce("_rows", F.lit(0)) - F.col("_distinct")).alias("n_duplicate_rows"),
                    F.lit(1).alias("_one")))
    out = (basic.join(top, "pos", "left").join(quart, "pos", "left")
           .withColumn("_one", F.lit(1)).join(F.broadcast(dups), "_one"))
    return out.select(
        F.element_at(names, F.col("pos") + 1).alias("column"), "n_rows", "n_missing",
        F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"),
        "mean", "std", "min", "p25", "p50", "p75", "max", "top_value", "top_count",
        "n_duplicate_rows")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ estimates of distinct non-null values.

    Values are compared as text, one (column, value) row per cell, so a single
    sketch aggregate grouped by column serves every column; ``rsd`` 0.015
    keeps the relative error well inside 5%, and small counts are exact.
    """
    fields = df.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    long = _long_values(df)
    est = long.groupBy("pos").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return est.select(F.element_at(names, F.col("pos") + 1).alias("column"), "approx_distinct")


def histogram(df: DataFrame, bins: int = HISTOGRAM_BINS, columns: list[str] | None = None) -> DataFrame:
    """Equal-width histograms of numeric columns.

    Output (column, bin, bin_lo, bin_hi, count) with ``bins`` bins per column
    between its minimum and maximum; the maximum falls in the last bin and
    empty bins are kept with count 0.  A constant column has one bin.
    """
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)
              and (columns is None or f.name in columns)]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("double").alias("x"))
        for f in fields]))).where(F.col("x").isNotNull())
    ranges = long.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    edges = ranges.select(
        "column", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.when(F.col("hi") > F.col("lo"), F.lit(bins - 1))
                             .otherwise(F.lit(0)))).alias("bin"))
    edges = edges.select("column", "bin",
                         (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                         F.when(F.col("bin") == bins - 1, F.col("hi"))
                         .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"))
    binned = long.join(F.broadcast(ranges), "column").select(
        "column",
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins),
                       F.lit(bins - 1))).otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    return (edges.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "bin_lo", "bin_hi",
                    F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def booking_delay_profile(tx: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """How late rows reach the feed, per calendar month of the transaction.

    The delay is the number of days from the transaction date to the UTC
    date of ``booked_at``.  Per month: rows, rows later than
    ``late_after_days``, their share, the exact median and 95th percentile
    of the delay and the largest delay.  A stream keyed by transaction month
    has to keep a month's state at least as long as its largest delay.
    """
    booked = F.to_date(F.to_utc_timestamp(F.col("booked_at"), F.current_timezone()))
    delays = (tx.where(F.col("transaction_date").isNotNull() & F.col("booked_at").isNotNull())
              .select(F.trunc("transaction_date", "month").alias("month_year"),
                      F.datediff(booked, F.col("transaction_date")).alias("delay")))
    late = F.col("delay") > late_after_days
    basic = delays.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
        F.max("delay").cast("bigint").alias("max_delay_days"))
    q = quantile_columns(exact_quantiles(delays, ["month_year"], "delay", (0.5, 0.95)),
                         ["month_year"], ("p50_delay_days", "p95_delay_days"))
    return basic.join(q, "month_year", "left").select(
        "month_year", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        "p50_delay_days", "p95_delay_days", "max_delay_days")


# Transaction types and merchant groups that the vocabularies miss or assign to no flow.
VOCABULARY_GAPS_SQL = """
WITH v AS (SELECT DISTINCT type, direction FROM transaction_types), t AS (
  SELECT b.*, 'type' AS kind, b.transaction_type AS value,
         CASE WHEN v.type IS NULL THEN 'unknown' ELSE 'no flow' END AS reason
  FROM bank_transactions b LEFT JOIN v ON b.transaction_type = v.type
  WHERE b.transaction_type IS NOT NULL AND (v.type IS NULL OR v.direction NOT IN ('In', 'Out'))
  UNION ALL
  SELECT b.*, 'mcc_group', CAST(b.mcc_group AS VARCHAR), 'unknown' FROM bank_transactions b
  WHERE b.mcc_group IS NOT NULL AND b.mcc_group NOT IN (SELECT mcc_group FROM mcc_groups WHERE mcc_group IS NOT NULL)
)
SELECT kind, value, reason, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       CAST(COALESCE(SUM(amount_internal_currency), 0) AS DOUBLE) AS amount_sum,
       MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date
FROM t GROUP BY ALL
"""


def vocabulary_gaps(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Types and merchant groups in use that are unknown, or whose direction belongs to no flow.

    One row for each such value, with its rows, customers, money and dates.  Text is
    compared exactly.
    """
    kind, group = F.col("transaction_type"), F.col("mcc_group")
    known = type_index_expr(vocab).isNotNull()
    no_flow = ~F.coalesce(direction_expr(vocab), F.lit("")).isin(INFLOW_DIRECTION, OUTFLOW_DIRECTION)
    type_gap = F.when(kind.isNotNull() & no_flow, F.struct(
        F.lit("type").alias("kind"), kind.alias("value"),
        F.when(known, F.lit("no flow")).otherwise(F.lit("unknown")).alias("reason")))
    group_gap = F.when(group.isNotNull() & ~group.isin(list(vocab.mcc_groups)), F.struct(
        F.lit("mcc_group").alias("kind"), group.cast("string").alias("value"), F.lit("unknown").alias("reason")))
    gaps = tx.select("user_id", "transaction_date", cents().alias("_cents"),
                     F.explode(F.array_compact(F.array(type_gap, group_gap))).alias("gap"))
    return (gaps.groupBy("gap.kind", "gap.value", "gap.reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 cents_sum_as_double(F.col("_cents")).alias("amount_sum"),
                 F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")))
