"""Named analyses over a folder of input tables.

Each function takes a session and a folder holding ``bank_transactions``,
``transaction_types``, ``mcc_groups``, ``flow_model_coefficients`` and
``saved_predictions`` as Parquet, and returns a DataFrame.  Jobs that write
tables put them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import (
    drift, evaluation, flows, history, models, periods, profiling, sampling, scoring, selection, series,
)
from ledgerlens.plans import incremental, ingest, learned, panel, report, serving
from ledgerlens.session import run_folder
from ledgerlens.sources import bundle, storage, tables, vocab as vocabulary

# The batch month the serving jobs score.
BATCH_MONTH = dt.date(2016, 7, 1)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed bound by name with declared types."""
    return tables.read_transactions(spark, tables.table_path(data_dir, "bank_transactions"))


def type_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction type table."""
    return tables.read_types(spark, tables.table_path(data_dir, "transaction_types"))


def mcc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant category group table."""
    return tables.read_mcc_groups(spark, tables.table_path(data_dir, "mcc_groups"))


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scorer weights."""
    return tables.read_coefficients(spark, tables.table_path(data_dir, "flow_model_coefficients"))


def saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved predictions with actual totals, bound by name."""
    return tables.read_predictions(spark, tables.table_path(data_dir, "saved_predictions"))


def load_vocabulary(spark: SparkSession, data_dir: str) -> vocabulary.Vocabulary:
    """The validated type and merchant-group vocabularies."""
    return vocabulary.load_vocabulary(type_table(spark, data_dir), mcc_table(spark, data_dir))


# ---------------------------------------------------------------- flows


def tag_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of every transaction from the type vocabulary."""
    v = load_vocabulary(spark, data_dir)
    return flows.tag_direction(transactions(spark, data_dir), v).select(
        "row_idx", "transaction_type", "direction")


def split_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow of every transaction."""
    v = load_vocabulary(spark, data_dir)
    return flows.split_flows(transactions(spark, data_dir), v)


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of every transaction."""
    return flows.month_bucket(transactions(spark, data_dir)).select(
        "row_idx", "transaction_date", "month_year")


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels for every month present."""
    return flows.month_labels(transactions(spark, data_dir))


def user_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow per customer over all dates."""
    v = load_vocabulary(spark, data_dir)
    return flows.user_flow_totals(transactions(spark, data_dir), v)


def monthly_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow per customer and month."""
    v = load_vocabulary(spark, data_dir)
    return flows.monthly_flow_totals(transactions(spark, data_dir), v)


def monthly_flow_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly flows over the customers active in each month."""
    return flows.monthly_flow_means(monthly_flow_totals(spark, data_dir))


def unpivot_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means as long rows for trend charts."""
    return flows.unpivot_monthly_means(monthly_flow_means(spark, data_dir))


# -------------------------------------------------------------- history


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly flows per customer over all active months."""
    v = load_vocabulary(spark, data_dir)
    return history.history_lookup(transactions(spark, data_dir), v)


def trailing_flow_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flows of up to five preceding active months per customer-month."""
    v = load_vocabulary(spark, data_dir)
    return history.trailing_flow_average(transactions(spark, data_dir), v)


def flag_new_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """First active month of each customer is new."""
    v = load_vocabulary(spark, data_dir)
    return history.flag_new_customer(transactions(spark, data_dir), v)


# ------------------------------------------------------------- features


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide activity features per customer over all dates."""
    v = load_vocabulary(spark, data_dir)
    return feat.activity_features(transactions(spark, data_dir), v)


def monthly_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity features per customer and month."""
    v = load_vocabulary(spark, data_dir)
    return feat.monthly_activity_features(transactions(spark, data_dir), v)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per vocabulary type per customer, one column per type."""
    v = load_vocabulary(spark, data_dir)
    return feat.type_counts(activity_features(spark, data_dir), v)


def type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vocabulary type's share of the amount per customer."""
    v = load_vocabulary(spark, data_dir)
    return feat.type_shares(activity_features(spark, data_dir), v)


def mcc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per merchant group per customer, plus the no-group bucket."""
    v = load_vocabulary(spark, data_dir)
    return feat.mcc_counts(activity_features(spark, data_dir), v)


def mcc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant group's share of the amount per customer."""
    v = load_vocabulary(spark, data_dir)
    return feat.mcc_shares(activity_features(spark, data_dir), v)


def distinct_types_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction type values per customer."""
    return activity_features(spark, data_dir).select("user_id", "num_ttypes_seen")


def distinct_mcc_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchant groups per customer, a missing group counting as one."""
    return activity_features(spark, data_dir).select("user_id", "num_mcc_groups_seen")


# --------------------------------------------------------------- series


def user_series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelations and relative stds of both flows per customer, one pass."""
    return series.user_series_statistics(monthly_flow_totals(spark, data_dir))


def flow_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-1 and lag-2 autocorrelation per customer and flow."""
    return series.flow_autocorrelation(monthly_flow_totals(spark, data_dir))


def flow_relative_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative standard deviation per customer and flow."""
    return series.flow_relative_std(monthly_flow_totals(spark, data_dir))


def describe_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of relative standard deviations per flow, exact quartiles."""
    return series.describe_distribution(flow_relative_std(spark, data_dir))


def approx_describe_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of relative standard deviations per flow, approximate quartiles."""
    return series.approx_describe_distribution(flow_relative_std(spark, data_dir))


def autocorr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the four autocorrelations side by side."""
    return series.autocorr_summary(flow_autocorrelation(spark, data_dir))


# ----------------------------------------------------------- evaluation


def segment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved predictions as long per-flow rows with their segment."""
    return evaluation.segment_predictions(saved_predictions(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four accuracy metrics and n_scored per flow and segment."""
    return evaluation.segment_metrics(segment_predictions(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per flow and segment."""
    return segment_metrics(spark, data_dir).select("flow", "segment", "rmse")


def r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination per flow and segment."""
    return segment_metrics(spark, data_dir).select("flow", "segment", "r2")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per flow and segment."""
    return segment_metrics(spark, data_dir).select("flow", "segment", "mae")


def bound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of actual totals inside the predicted bounds per flow and segment."""
    return segment_metrics(spark, data_dir).select("flow", "segment", "bound_coverage")


def bound_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval width per customer and flow."""
    return evaluation.bound_size(segment_predictions(spark, data_dir))


def union_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval widths stacked under their segment."""
    return evaluation.union_segments(segment_predictions(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted totals per customer and flow."""
    return evaluation.predicted_vs_actual(segment_predictions(spark, data_dir))


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-versus-actual density grid per flow and segment."""
    return evaluation.predicted_vs_actual_grid(segment_predictions(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted minus actual per customer and flow."""
    return evaluation.residuals(segment_predictions(spark, data_dir))


def bound_size_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of interval width per flow and segment."""
    return evaluation.bound_size_box_stats(segment_predictions(spark, data_dir))


def approx_bound_size_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of interval width per flow and segment."""
    return evaluation.approx_bound_size_box_stats(segment_predictions(spark, data_dir))


# ------------------------------------------------------------- sampling


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids, the frame for sampling."""
    return sampling.distinct_users(transactions(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of 200 distinct customers."""
    return sampling.sample_users(distinct_users(spark, data_dir), 200)


def filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the customers in the saved predictions."""
    return sampling.filter_users(monthly_flow_totals(spark, data_dir),
                                 saved_predictions(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transactions in date order, null dates last."""
    return sampling.sort_by_date(transactions(spark, data_dir))


def sample_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """July 2016 rows of 200 sampled customers, written as CSV and reread."""
    extract = sampling.sample_month_extract(transactions(spark, data_dir), BATCH_MONTH, 200)
    path = storage.write_table(extract, run_folder(spark, "sample_month_extract"),
                               fmt="csv")
    reread = storage.read_table(spark, path, tables.TRANSACTION_COLUMNS, fmt="csv",
                                table="extract")
    return sampling.sort_by_date(reread)


def user_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flows of 50 sampled customers with month labels."""
    return sampling.user_trajectories(monthly_flow_totals(spark, data_dir), 50)


# ---------------------------------------------------- panel and pruning


def join_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, month) features, targets, trailing averages and new flag."""
    v = load_vocabulary(spark, data_dir)
    return panel.join_training_panel(transactions(spark, data_dir), v)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of training-panel value columns."""
    v = load_vocabulary(spark, data_dir)
    return panel.panel_correlations(panel.join_training_panel(transactions(spark, data_dir), v), v)


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict lower triangle of the panel correlation matrix."""
    return selection.correlation_triangle(correlation_matrix(spark, data_dir))


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate column with its earlier, strongly correlated candidates."""
    v = load_vocabulary(spark, data_dir)
    return selection.correlated_groups(correlation_matrix(spark, data_dir),
                                       panel.candidate_columns(v))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| of each candidate column with monthly outflow."""
    v = load_vocabulary(spark, data_dir)
    return selection.target_correlation(correlation_matrix(spark, data_dir),
                                        panel.candidate_columns(v))


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the greedy correlation pruning drops, with the group that dropped them."""
    v = load_vocabulary(spark, data_dir)
    matrix = correlation_matrix(spark, data_dir).persist()
    # The result is built from the collected groups and scores, so the matrix can go.
    dropped = selection.prune_correlated(matrix, panel.candidate_columns(v))
    matrix.unpersist()
    return dropped


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned training table, written with the history lookup beside it."""
    v = load_vocabulary(spark, data_dir)
    out = panel.training_table(transactions(spark, data_dir), v,
                               run_folder(spark, "training_table"))
    return out["training_table"]


def training_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned training table reread from storage."""
    return training_table(spark, data_dir)


# -------------------------------------------------------------- serving


def scorer(spark: SparkSession, data_dir: str) -> scoring.Scorer:
    """The validated stored scorer."""
    return scoring.load_scorer(coefficient_table(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features for July 2016 with history from earlier months."""
    v = load_vocabulary(spark, data_dir)
    return serving.serving_features(transactions(spark, data_dir), v, BATCH_MONTH,
                                    scorer=scorer(spark, data_dir))


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """July 2016 activity features with earlier-month history averages."""
    v = load_vocabulary(spark, data_dir)
    return serving.join_history(transactions(spark, data_dir), v, BATCH_MONTH)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's serving features in each flow's stored order."""
    v = load_vocabulary(spark, data_dir)
    return scoring.select_model_features(serving_features(spark, data_dir),
                                         scorer(spark, data_dir), v)


def predict_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point estimates of July 2016 flows from the stored scorer."""
    v = load_vocabulary(spark, data_dir)
    return scoring.predict_point(serving_features(spark, data_dir), scorer(spark, data_dir), v)


def predict_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point, lower and upper estimates of July 2016 flows."""
    v = load_vocabulary(spark, data_dir)
    return scoring.predict_bounds(serving_features(spark, data_dir), scorer(spark, data_dir), v)


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """July 2016 estimates with the actual July totals."""
    v = load_vocabulary(spark, data_dir)
    return serving.score_batch(transactions(spark, data_dir), v, scorer(spark, data_dir),
                               BATCH_MONTH)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores July 2016, writes predictions and the evaluation report."""
    v = load_vocabulary(spark, data_dir)
    return serving.batch_predict(transactions(spark, data_dir), v, scorer(spark, data_dir),
                                 BATCH_MONTH, run_folder(spark, "batch_predict"))


def predictions_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch predictions written and reread with declared types."""
    return batch_predict(spark, data_dir)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and interval-width report of the saved predictions."""
    return report.evaluation_report(saved_predictions(spark, data_dir),
                                    run_folder(spark, "evaluation_report"))


def evaluate_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the saved predictions, reread by column name."""
    return report.evaluate_saved_predictions(
        spark, tables.table_path(data_dir, "saved_predictions"),
        run_folder(spark, "evaluate_saved_predictions"))


def metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment metrics written as one table per flow and reread."""
    metrics = evaluation.segment_metrics(segment_predictions(spark, data_dir))
    paths = report.write_metrics(metrics, run_folder(spark, "metrics_sink"))
    return report.read_metrics(spark, paths)


# ------------------------------------------------- dimensions and storage


def type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type vocabulary in type_id order; conflicting repeats fail."""
    return vocabulary.type_dimension(type_table(spark, data_dir))


def mcc_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant-group vocabulary in code order; conflicting repeats fail."""
    return vocabulary.mcc_dimension(mcc_table(spark, data_dir))


def history_lookup_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history lookup written and reread with declared types."""
    path = storage.write_table(history_lookup(spark, data_dir),
                               run_folder(spark, "history_lookup_io"))
    return tables.read_lookup(spark, path, fmt="parquet")


def model_bundle_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the model bundle and returns the reloaded weights."""
    path = bundle.save_bundle(run_folder(spark, "model_bundle"), type_table(spark, data_dir),
                              mcc_table(spark, data_dir), history_lookup(spark, data_dir),
                              coefficient_table(spark, data_dir))
    return bundle.load_bundle(spark, path).weights


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed bound by name, quarantined and written partitioned by month."""
    out = ingest.ingest_transactions(spark, tables.table_path(data_dir, "bank_transactions"),
                                     run_folder(spark, "ingest"))
    return out["transactions"]


# ------------------------------------------------------------ profiling


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every transaction column."""
    return profiling.column_info(transactions(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every transaction column."""
    return profiling.profile_table(transactions(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the numeric transaction columns."""
    return profiling.histogram(transactions(spark, data_dir))


def booking_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the transaction rows reach the feed, per month."""
    return profiling.booking_delay_profile(transactions(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every transaction column."""
    return profiling.approx_distinct_counts(transactions(spark, data_dir))


# --------------------------------------------------------------- models


def train_flow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits flow models on months before July 2016 and estimates July 2016.

    The fitted models are saved and reloaded; the estimates come from the
    reloaded models.
    """
    v = load_vocabulary(spark, data_dir)
    out_dir = run_folder(spark, "flow_models")
    # Training and scoring both read the panel: it is written once to the
    # shared folder, which also cuts the lineage back to the raw rows.
    storage.write_table(panel.join_training_panel(transactions(spark, data_dir), v),
                        f"{out_dir}/panel")
    rows = spark.read.parquet(f"{out_dir}/panel")
    models.train_flow_models(rows, BATCH_MONTH, v, f"{out_dir}/models")
    reloaded = models.load_flow_models(spark, f"{out_dir}/models", v)
    july = rows.where(F.col("month_year") == F.lit(BATCH_MONTH))
    return models.apply_flow_models(reloaded, july)


# ---------------------------------------------------------- incremental

# The span of the feed, and the months the serving table is refreshed for.
SPAN_FIRST, SPAN_LAST = dt.date(2015, 1, 1), dt.date(2016, 9, 1)
SERVING_FIRST = dt.date(2016, 1, 1)


def refresh_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history lookup merged month by month into a stored table."""
    v = load_vocabulary(spark, data_dir)
    return incremental.refresh_history_lookup(
        transactions(spark, data_dir), v, incremental.month_range(SPAN_FIRST, SPAN_LAST),
        run_folder(spark, "history_store"))


def backtest_monthly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scoring repeated for every month, with accuracy per month."""
    v = load_vocabulary(spark, data_dir)
    return incremental.backtest_monthly_scoring(
        transactions(spark, data_dir), v, scorer(spark, data_dir),
        incremental.month_range(SPAN_FIRST, SPAN_LAST), run_folder(spark, "backtest"))


def upsert_serving_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer serving table holding each customer's latest scored month."""
    v = load_vocabulary(spark, data_dir)
    return incremental.upsert_serving_predictions(
        transactions(spark, data_dir), v, scorer(spark, data_dir),
        incremental.month_range(SERVING_FIRST, SPAN_LAST), run_folder(spark, "serving_store"))


# ------------------------------------------------------- learned quantiles


def quantile_flow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of monthly flows, learned before July 2016 and estimated for the months from then on."""
    return learned.quantile_flow_models(transactions(spark, data_dir), load_vocabulary(spark, data_dir),
                                        BATCH_MONTH, run_folder(spark, "quantile_models"))


def monthly_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's flows with bounds for every customer active in July 2016."""
    return learned.monthly_flow_forecast(transactions(spark, data_dir), load_vocabulary(spark, data_dir),
                                         BATCH_MONTH, run_folder(spark, "forecast"))


def tune_flow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the flow models judged on the two months before July 2016."""
    return learned.tune_flow_models(
        transactions(spark, data_dir), load_vocabulary(spark, data_dir),
        incremental.month_range(dt.date(2016, 5, 1), dt.date(2016, 6, 1)), run_folder(spark, "tuning"))


def train_serve_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models trained before July 2016, stored as a bundle, and July scored and evaluated from it."""
    return learned.train_serve_evaluate(transactions(spark, data_dir), type_table(spark, data_dir),
                                        mcc_table(spark, data_dir), BATCH_MONTH, run_folder(spark, "trained"))


# ------------------------------------------------------- monitoring and files


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far July 2016 features have moved from those of the months before."""
    tx, v = transactions(spark, data_dir), load_vocabulary(spark, data_dir)
    baseline = panel.join_training_panel(tx.where(F.col("transaction_date") < F.lit(BATCH_MONTH)), v)
    batch = serving.serving_features(tx, v, BATCH_MONTH)
    return drift.feature_drift(baseline, batch, {
        name: feat.feature_value(name, v, batch.columns) for name in learned.panel_features(v)})


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to each customer's July 2016 point estimates."""
    path = storage.write_table(serving_features(spark, data_dir), run_folder(spark, "explained"))
    return scoring.explain_point(spark.read.parquet(path), scorer(spark, data_dir), load_vocabulary(spark, data_dir))


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and merchant groups that the vocabularies miss or assign to no flow."""
    return profiling.vocabulary_gaps(transactions(spark, data_dir), load_vocabulary(spark, data_dir))


def as_booked_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training panel with features as known at each month's close."""
    return panel.as_booked_panel(transactions(spark, data_dir), load_vocabulary(spark, data_dir))


def backtest_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy with its change from month to month."""
    return incremental.backtest_accuracy_trend(
        transactions(spark, data_dir), load_vocabulary(spark, data_dir), scorer(spark, data_dir),
        incremental.month_range(SPAN_FIRST, SPAN_LAST), run_folder(spark, "accuracy_trend"))


def flow_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of monthly flows over every period of months, from stored monthly summaries."""
    monthly = flows.monthly_flow_cents(transactions(spark, data_dir), load_vocabulary(spark, data_dir))
    store = periods.store_summaries(monthly, run_folder(spark, "month_summaries"))
    return periods.describe_periods(spark, store, incremental.month_range(SPAN_FIRST, SPAN_LAST))
