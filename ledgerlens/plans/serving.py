"""Serving: model-ready features for a batch month, scoring and batch prediction.

A batch is the transactions of one calendar month.  Its features come from
the batch rows only; history comes from the months before it, either a
stored lookup or computed from the feed with that cutoff, so the scored
month never leaks into its own history.  Features and actual totals come
from the same grouped aggregate over the batch rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import ACTIVITY_COLUMNS, activity_features
from ledgerlens.operators.history import history_lookup
from ledgerlens.operators.sampling import month_rows
from ledgerlens.operators.scoring import (
    PREDICTION_ESTIMATES, Scorer, check_features, estimate_columns,
)
from ledgerlens.plans.report import evaluation_report
from ledgerlens.sources.storage import read_table, write_table
from ledgerlens.sources.tables import PREDICTION_COLUMNS, read_export
from ledgerlens.sources.vocab import Vocabulary

from ledgerlens.operators.features import _ACTIVITY_SQL_TEMPLATE
from ledgerlens.operators.flows import USER_FLOW_TOTALS_SQL, flow_totals_from_cents
from ledgerlens.operators.history import HISTORY_LOOKUP_SQL

_JULY = "transaction_date >= DATE '2016-07-01' AND transaction_date < DATE '2016-08-01'"

# Activity features of July 2016 customers with history from earlier months.
SERVING_FEATURES_SQL = "WITH a AS (" + _ACTIVITY_SQL_TEMPLATE.format(
    month="CAST(NULL AS DATE)", date_filter="AND " + _JULY, month_out="") + \
    "), h AS (" + HISTORY_LOOKUP_SQL.replace(
        "AND b.transaction_date IS NOT NULL", "AND b.transaction_date < DATE '2016-07-01'") + """)
SELECT a.*, h.prev_monthly_in_flow_avg, h.prev_monthly_out_flow_avg,
       h.prev_monthly_in_flow_avg IS NULL AS is_new_customer
FROM a LEFT JOIN h USING (user_id)
"""

# July 2016 features with history, without the flag.
JOIN_HISTORY_SQL = "SELECT * EXCLUDE (is_new_customer) FROM (" + SERVING_FEATURES_SQL + ")"

_SCORING_CTE = "WITH s AS (" + SERVING_FEATURES_SQL + """),
vt AS (SELECT list('ttype_' || type || '_count' ORDER BY type_id) AS tcn,
              list('ttype_' || type || '_share' ORDER BY type_id) AS tsn
       FROM (SELECT DISTINCT type_id, type FROM transaction_types)),
vm AS (SELECT list('mcc_' || g || '_count' ORDER BY o) AS mcn, list('mcc_' || g || '_share' ORDER BY o) AS msn
       FROM (SELECT DISTINCT CAST(mcc_group AS VARCHAR) AS g, mcc_group AS o FROM mcc_groups
             UNION ALL SELECT 'nan', 1000000000)),
long AS (
  SELECT s.user_id,
    unnest(vt.tcn || vt.tsn || vm.mcn || vm.msn || ['num_ttypes_seen', 'num_mcc_groups_seen',
           'prev_monthly_in_flow_avg', 'prev_monthly_out_flow_avg', 'is_new_customer']) AS name,
    unnest(CAST(s.type_counts AS DOUBLE[]) || s.type_shares
           || CAST(s.mcc_counts AS DOUBLE[]) || s.mcc_shares
           || [CAST(s.num_ttypes_seen AS DOUBLE), CAST(s.num_mcc_groups_seen AS DOUBLE),
               s.prev_monthly_in_flow_avg, s.prev_monthly_out_flow_avg,
               CASE WHEN s.is_new_customer THEN 1.0 ELSE 0.0 END]) AS value
  FROM s, vt, vm
),
coef AS (SELECT DISTINCT flow, model, position, feature, weight FROM flow_model_coefficients),
est AS (
  SELECT u.user_id, c.flow, c.model,
         SUM(c.weight * CASE WHEN c.feature = 'intercept' THEN 1.0 ELSE COALESCE(l.value, 0) END) AS e
  FROM (SELECT DISTINCT user_id FROM s) u CROSS JOIN coef c
  LEFT JOIN long l ON l.user_id = u.user_id AND l.name = c.feature
  GROUP BY u.user_id, c.flow, c.model
), p AS (
  SELECT s.user_id, s.is_new_customer,
    MAX(e) FILTER (WHERE flow = 'inflow' AND model = 'point') AS in_flow_sum_pred,
    MAX(e) FILTER (WHERE flow = 'inflow' AND model = 'lo') AS in_flow_sum_pred_lo,
    MAX(e) FILTER (WHERE flow = 'inflow' AND model = 'hi') AS in_flow_sum_pred_hi,
    MAX(e) FILTER (WHERE flow = 'outflow' AND model = 'point') AS out_flow_sum_pred,
    MAX(e) FILTER (WHERE flow = 'outflow' AND model = 'lo') AS out_flow_sum_pred_lo,
    MAX(e) FILTER (WHERE flow = 'outflow' AND model = 'hi') AS out_flow_sum_pred_hi
  FROM s JOIN est USING (user_id) GROUP BY s.user_id, s.is_new_customer
)
"""

# Each customer's July 2016 features in each flow's stored order.
SELECT_MODEL_FEATURES_SQL = _SCORING_CTE + """
SELECT l.user_id, c.flow, c.position, c.feature, l.value
FROM long l JOIN coef c ON c.feature = l.name
WHERE c.model = 'point' AND c.feature <> 'intercept'
"""

# Point estimates of July 2016 flows.
PREDICT_POINT_SQL = _SCORING_CTE + """
SELECT user_id, is_new_customer, in_flow_sum_pred, out_flow_sum_pred FROM p
"""

# Point and bound estimates of July 2016 flows.
PREDICT_BOUNDS_SQL = _SCORING_CTE + "SELECT * FROM p"

# Estimates with actual July 2016 totals.
JOIN_ACTUALS_SQL = _SCORING_CTE + ", t AS (" + USER_FLOW_TOTALS_SQL.replace(
    "WHERE b.user_id IS NOT NULL", "WHERE b.user_id IS NOT NULL AND " + _JULY.replace(
        "transaction_date", "b.transaction_date")) + """)
SELECT p.*, t.in_flow_sum, t.out_flow_sum FROM p JOIN t USING (user_id)
"""

# What each term adds to the point estimates of July 2016, and its mean over the customers.
EXPLAIN_POINT_SQL = _SCORING_CTE + """, c AS (
  SELECT u.user_id, c.flow, c.position, c.feature, c.weight,
         CASE WHEN c.feature = 'intercept' THEN 1.0 ELSE COALESCE(l.value, 0) END AS value
  FROM (SELECT user_id FROM s) u CROSS JOIN (SELECT * FROM coef WHERE model = 'point') c
  LEFT JOIN long l ON l.user_id = u.user_id AND l.name = c.feature)
SELECT user_id, flow, position, feature, value, weight * value AS contribution,
       AVG(weight * value) OVER (PARTITION BY flow, position) AS average_contribution
FROM c
"""

SERVING_COLUMNS = ["user_id", *ACTIVITY_COLUMNS, "prev_monthly_in_flow_avg",
                   "prev_monthly_out_flow_avg", "is_new_customer"]


def batch_rows(tx: DataFrame, month: dt.date | None) -> DataFrame:
    """Rows dated in ``month`` with a customer; every row with a customer without a month."""
    rows = tx if month is None else month_rows(tx, month)
    return rows.where(F.col("user_id").isNotNull())


def _with_history(features: DataFrame, history: DataFrame) -> DataFrame:
    hist = history.select("user_id", "prev_monthly_in_flow_avg", "prev_monthly_out_flow_avg")
    joined = features.join(hist, "user_id", "left")
    return joined.withColumn("is_new_customer", F.col("prev_monthly_in_flow_avg").isNull())


def serving_frame(tx: DataFrame, vocab: Vocabulary, month: dt.date | None,
                  history: DataFrame | None = None) -> DataFrame:
    """Serving features plus the exact batch totals ``in_cents``/``out_cents``.

    Without a stored ``history`` it is computed from the feed over the
    months before ``month``; the left join keeps every batch customer and
    drops customers seen only in history.
    """
    features = activity_features(batch_rows(tx, month), vocab, with_flows=True)
    if history is None:
        if month is None:
            raise ValueError("a batch without a month needs a stored history lookup")
        history = history_lookup(tx, vocab, cutoff=month)
    return _with_history(features, history)


def serving_features(tx: DataFrame, vocab: Vocabulary, month: dt.date,
                     history: DataFrame | None = None, scorer: Scorer | None = None) -> DataFrame:
    """One model-ready row per customer active in ``month``.

    With ``scorer`` the job fails, naming them, when a stored feature is not
    produced.
    """
    out = serving_frame(tx, vocab, month, history).select(*SERVING_COLUMNS)
    if scorer is not None:
        check_features(out, vocab, scorer)
    return out


def join_history(tx: DataFrame, vocab: Vocabulary, month: dt.date) -> DataFrame:
    """Batch activity features with the history averages of earlier months."""
    return serving_features(tx, vocab, month).drop("is_new_customer")


def score_batch(tx: DataFrame, vocab: Vocabulary, scorer: Scorer, month: dt.date | None,
                history: DataFrame | None = None) -> DataFrame:
    """Predictions with actual totals for every customer active in ``month``."""
    frame = flow_totals_from_cents(serving_frame(tx, vocab, month, history))
    check_features(frame.select(*SERVING_COLUMNS), vocab, scorer)
    # Estimates and actual totals come from the same row: no join.
    est = estimate_columns(scorer, vocab, frame.columns)
    return frame.select("user_id", "is_new_customer",
                        *[est[n].alias(n) for n in PREDICTION_ESTIMATES],
                        "in_flow_sum", "out_flow_sum")


def batch_predict(tx: DataFrame, vocab: Vocabulary, scorer: Scorer, month: dt.date | None,
                  out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Scores a batch month, writes the predictions and the evaluation report.

    ``out_dir/predictions`` holds the predictions and ``out_dir/report`` the
    report tables; a rerun replaces both.  Returns the predictions reread
    with declared types.
    """
    return publish_predictions(score_batch(tx, vocab, scorer, month, history), out_dir)


def publish_predictions(predictions: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Writes ``out_dir/predictions`` and ``out_dir/report``; returns the predictions reread.

    Customer ids keep the type that they have in ``predictions``.
    """
    path = write_table(predictions, f"{out_dir}/predictions", fmt)
    columns = PREDICTION_COLUMNS | {"user_id": predictions.schema["user_id"].dataType.simpleString()}
    reread = read_table(predictions.sparkSession, path, columns, fmt, table="predictions")
    evaluation_report(reread, f"{out_dir}/report")
    return reread


def batch_predict_files(spark, transactions_path: str, bundle_path: str, out_dir: str,
                        month: dt.date | None = None, fmt: str | None = None) -> DataFrame:
    """Batch scoring from files: a transaction export, a model bundle, an output folder.

    The export is read by column name (CSV with a header, Parquet or JSON);
    extra columns are ignored.  Without ``month`` every row of the export is
    the batch, so the export should hold one month; history comes from the
    bundle's lookup.  Writes ``out_dir/predictions`` and ``out_dir/report``.
    """
    from ledgerlens.sources.bundle import load_bundle
    from ledgerlens.sources.tables import read_transactions

    loaded = load_bundle(spark, bundle_path)
    tx = read_transactions(spark, transactions_path, fmt)
    return batch_predict(tx, loaded.vocabulary, loaded.scorer, month, out_dir, loaded.history)


def batch_predict_csv(spark, export: str, vocab: Vocabulary, scorer: Scorer, month: dt.date,
                      out_dir: str) -> DataFrame:
    """Scores ``month`` from a CSV export whose customer ids are any text.

    Ids are compared and written exactly as they stand in the export.  An empty
    field is a missing value; no other text is.  A number or date that cannot be
    read fails, naming its column and text.  The predictions are a CSV file with a
    header under ``out_dir/predictions``, and the report is made from that file.
    """
    return publish_predictions(score_batch(read_export(spark, export), vocab, scorer, month), out_dir, "csv")
