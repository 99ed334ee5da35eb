"""The monthly training panel and the pruned training table.

One grouped aggregate per (customer, month) computes the activity features
and the two monthly targets together; one window over the aggregated rows
adds the trailing averages and the new-customer flag.  So the panel costs
one scan, one partially aggregated shuffle of the raw rows and one shuffle
of the (much smaller) customer-month rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.flows import cents_to_double, month_start
from ledgerlens.operators.features import ACTIVITY_COLUMNS, activity_features, flat_features
from ledgerlens.operators.flows import flow_sum_exprs, flow_totals_from_cents, monthly_flow_totals
from ledgerlens.operators.history import (
    TRAILING_MONTHS, history_from_monthly, with_trailing_history,
)
from ledgerlens.operators.selection import correlation_matrix, prune_correlated
from ledgerlens.sources.storage import write_table
from ledgerlens.sources.vocab import Vocabulary

from ledgerlens.operators.features import MONTHLY_ACTIVITY_FEATURES_SQL
from ledgerlens.operators.flows import MONTHLY_FLOW_TOTALS_SQL
from ledgerlens.operators.history import FLAG_NEW_CUSTOMER_SQL, TRAILING_FLOW_AVERAGE_SQL

# The training panel: monthly features joined with targets, history and flag.
JOIN_TRAINING_PANEL_SQL = ("WITH a AS (" + MONTHLY_ACTIVITY_FEATURES_SQL + "), t AS ("
                           + MONTHLY_FLOW_TOTALS_SQL + "), h AS (" + TRAILING_FLOW_AVERAGE_SQL
                           + "), n AS (" + FLAG_NEW_CUSTOMER_SQL + """)
SELECT a.user_id, a.month_year, a.type_counts, a.type_shares, a.mcc_counts, a.mcc_shares,
       a.num_ttypes_seen, a.num_mcc_groups_seen, t.in_flow_sum, t.out_flow_sum,
       h.prev_monthly_in_flow_avg, h.prev_monthly_out_flow_avg, n.is_new_customer
FROM a JOIN t USING (user_id, month_year) JOIN h USING (user_id, month_year)
JOIN n USING (user_id, month_year)
""")

TARGETS = ("in_flow_sum", "out_flow_sum")
HISTORY_COLUMNS = ("prev_monthly_in_flow_avg", "prev_monthly_out_flow_avg")
PANEL_COLUMNS = ["user_id", "month_year", *ACTIVITY_COLUMNS, *TARGETS, *HISTORY_COLUMNS,
                 "is_new_customer"]


def panel_with_cents(tx: DataFrame, vocab: Vocabulary,
                        months: int = TRAILING_MONTHS) -> DataFrame:
    """The panel plus the exact monthly sums ``in_cents``/``out_cents``."""
    monthly = activity_features(tx, vocab, monthly=True, with_flows=True)
    return flow_totals_from_cents(with_trailing_history(monthly, months))


def join_training_panel(tx: DataFrame, vocab: Vocabulary,
                        months: int = TRAILING_MONTHS) -> DataFrame:
    """(customer, month) rows: activity features, targets, trailing averages, flag."""
    return panel_with_cents(tx, vocab, months).select(*PANEL_COLUMNS)


def panel_value_columns(vocab: Vocabulary) -> list[str]:
    """The numeric and boolean panel columns in order, arrays flattened by name."""
    return vocab.feature_names() + [*TARGETS, *HISTORY_COLUMNS, "is_new_customer"]


def flat_panel(panel: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The panel with every array element as its own named column."""
    return flat_features(panel, vocab)


def candidate_columns(vocab: Vocabulary, include_targets: bool = False) -> list[str]:
    cols = panel_value_columns(vocab)
    return cols if include_targets else [c for c in cols if c not in TARGETS]


def panel_correlations(panel: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Pearson r of every pair of panel value columns."""
    return correlation_matrix(flat_panel(panel, vocab), panel_value_columns(vocab))


def training_table(tx: DataFrame, vocab: Vocabulary, out_dir: str,
                   threshold: float = 0.90, months: int = TRAILING_MONTHS,
                   include_targets: bool = False) -> dict[str, DataFrame]:
    """Builds and writes the pruned training table and the history lookup beside it.

    The panel is persisted once because the correlation job and the writer
    both read it.  Written under ``out_dir``: ``training_table`` (Parquet,
    flat columns minus the pruned ones), ``history_lookup`` (mean monthly
    flows over all active months) and ``pruned_columns``.
    """
    panel = panel_with_cents(tx, vocab, months).persist()
    try:
        matrix = panel_correlations(panel.select(*PANEL_COLUMNS), vocab).persist()
        dropped = prune_correlated(matrix, candidate_columns(vocab, include_targets),
                                   threshold).persist()
        drop_names = [r["col"] for r in dropped.collect()]
        table = flat_panel(panel.select(*PANEL_COLUMNS), vocab).drop(*drop_names)
        write_table(table, f"{out_dir}/training_table")
        write_table(history_from_monthly(panel.select("user_id", "month_year", "in_cents", "out_cents"))
                    .select("user_id", "prev_monthly_in_flow_avg", "prev_monthly_out_flow_avg"),
                    f"{out_dir}/history_lookup")
        write_table(dropped.coalesce(1), f"{out_dir}/pruned_columns")
        dropped.unpersist()
        matrix.unpersist()
    finally:
        panel.unpersist()
    spark = tx.sparkSession
    return {
        "training_table": spark.read.parquet(f"{out_dir}/training_table"),
        "history_lookup": spark.read.parquet(f"{out_dir}/history_lookup"),
        "pruned_columns": spark.read.parquet(f"{out_dir}/pruned_columns"),
    }


def as_booked_panel(tx: DataFrame, vocab: Vocabulary, months: int = TRAILING_MONTHS) -> DataFrame:
    """The training panel with features as known when each month closed, and final totals.

    A month closes when the next one begins, in UTC; a row is known from its
    ``booked_at`` on.  Late rows count in the totals of their own month and in the
    history of months that close later, but in no feature from before they came in.
    """
    booked = month_start(F.to_utc_timestamp("booked_at", F.current_timezone()))
    rows = tx.withColumn("_booked", booked)
    in_time = activity_features(rows.where(F.col("_booked") <= month_start()), vocab, monthly=True)

    # Per customer at most one row for each pair of months: the transactions' and the bookings'.
    parts = (rows.where("user_id is not null and transaction_date is not null and _booked is not null")
             .groupBy("user_id", month_start().alias("_month"), "_booked").agg(*flow_sum_exprs(vocab)))
    known = (in_time.select("user_id", "month_year").join(parts, "user_id")
             .where("_month < month_year and _booked <= month_year")
             .groupBy("user_id", "month_year", "_month")
             .agg(F.sum("in_cents").alias("in_cents"), F.sum("out_cents").alias("out_cents")))
    latest = Window.partitionBy("user_id", "month_year").orderBy(F.desc("_month"))
    history = (known.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= months)
               .groupBy("user_id", "month_year")
               .agg(*[(cents_to_double(F.sum(f"{flow}_cents")) / F.count(F.lit(1))).alias(f"prev_monthly_{flow}_flow_avg")
                      for flow in ("in", "out")]))
    return (in_time.join(monthly_flow_totals(tx, vocab), ["user_id", "month_year"])
            .join(history, ["user_id", "month_year"], "left")
            .withColumn("is_new_customer", F.col("prev_monthly_in_flow_avg").isNull())
            .select(*PANEL_COLUMNS))
