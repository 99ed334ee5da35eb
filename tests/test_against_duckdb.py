"""Every analysis with a SQL statement of its result, against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck, scale_dir
from ledgerlens import jobs
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import features, flows, history, profiling, sampling, series
from ledgerlens.plans import ingest, panel, serving
from ledgerlens.sources import bundle, vocab

CASES = [
    ("tag_direction", flows.TAG_DIRECTION_SQL, None),
    ("split_flows", flows.SPLIT_FLOWS_SQL, None),
    ("month_bucket", flows.MONTH_BUCKET_SQL, None),
    ("month_labels", flows.MONTH_LABELS_SQL, ["month_year"]),
    ("user_flow_totals", flows.USER_FLOW_TOTALS_SQL, ["user_id"]),
    ("monthly_flow_totals", flows.MONTHLY_FLOW_TOTALS_SQL, ["user_id", "month_year"]),
    ("monthly_flow_means", flows.MONTHLY_FLOW_MEANS_SQL, ["month_year"]),
    ("unpivot_monthly_means", flows.UNPIVOT_MONTHLY_MEANS_SQL, ["month_year", "variable"]),
    ("history_lookup", history.HISTORY_LOOKUP_SQL, ["user_id"]),
    ("trailing_flow_average", history.TRAILING_FLOW_AVERAGE_SQL, ["user_id", "month_year"]),
    ("flag_new_customer", history.FLAG_NEW_CUSTOMER_SQL, ["user_id", "month_year"]),
    ("activity_features", features.ACTIVITY_FEATURES_SQL, ["user_id"]),
    ("monthly_activity_features", features.MONTHLY_ACTIVITY_FEATURES_SQL,
     ["user_id", "month_year"]),
    ("distinct_types_seen", features.DISTINCT_TYPES_SEEN_SQL, ["user_id"]),
    ("distinct_mcc_seen", features.DISTINCT_MCC_SEEN_SQL, ["user_id"]),
    ("join_training_panel", panel.JOIN_TRAINING_PANEL_SQL, ["user_id", "month_year"]),
    ("flow_autocorrelation", series.FLOW_AUTOCORRELATION_SQL, ["user_id", "flow"]),
    ("flow_relative_std", series.FLOW_RELATIVE_STD_SQL, ["user_id", "flow"]),
    ("user_series_statistics", series.USER_SERIES_STATISTICS_SQL, ["user_id"]),
    ("describe_distribution", series.DESCRIBE_DISTRIBUTION_SQL, ["flow"]),
    ("autocorr_summary", series.AUTOCORR_SUMMARY_SQL, ["statistic"]),
    ("segment_predictions", ev.SEGMENT_PREDICTIONS_SQL, ["user_id", "flow"]),
    ("segment_metrics", ev.SEGMENT_METRICS_SQL, ["flow", "segment"]),
    ("rmse", ev.RMSE_SQL, ["flow", "segment"]),
    ("r_squared", ev.R_SQUARED_SQL, ["flow", "segment"]),
    ("mae", ev.MAE_SQL, ["flow", "segment"]),
    ("bound_coverage", ev.BOUND_COVERAGE_SQL, ["flow", "segment"]),
    ("bound_size", ev.BOUND_SIZE_SQL, ["user_id", "flow"]),
    ("union_segments", ev.UNION_SEGMENTS_SQL, None),
    ("predicted_vs_actual", ev.PREDICTED_VS_ACTUAL_SQL, ["user_id", "flow"]),
    ("residuals", ev.RESIDUALS_SQL, ["user_id", "flow"]),
    ("bound_size_box_stats", ev.BOUND_SIZE_BOX_STATS_SQL, ["flow", "segment"]),
    ("metrics_sink", ev.SEGMENT_METRICS_SQL, ["flow", "segment"]),
    ("evaluate_saved_predictions", ev.SEGMENT_METRICS_SQL, ["flow", "segment"]),
    ("distinct_users", sampling.DISTINCT_USERS_SQL, ["user_id"]),
    ("filter_users", sampling.FILTER_USERS_SQL, ["user_id", "month_year"]),
    ("sort_by_date", sampling.SORT_BY_DATE_SQL, None),
    ("serving_features", serving.SERVING_FEATURES_SQL, ["user_id"]),
    ("join_history", serving.JOIN_HISTORY_SQL, ["user_id"]),
    ("select_model_features", serving.SELECT_MODEL_FEATURES_SQL,
     ["user_id", "flow", "position"]),
    ("predict_point", serving.PREDICT_POINT_SQL, ["user_id"]),
    ("predict_bounds", serving.PREDICT_BOUNDS_SQL, ["user_id"]),
    ("join_actuals", serving.JOIN_ACTUALS_SQL, ["user_id"]),
    ("batch_predict", serving.JOIN_ACTUALS_SQL, ["user_id"]),
    ("type_dimension", vocab.TYPE_DIMENSION_SQL, ["type"]),
    ("mcc_dimension", vocab.MCC_DIMENSION_SQL, ["mcc_group"]),
    ("history_lookup_io", history.HISTORY_LOOKUP_SQL, ["user_id"]),
    ("model_bundle_io", bundle.MODEL_BUNDLE_WEIGHTS_SQL, ["flow", "model", "position"]),
    ("ingest_transactions", ingest.INGEST_TRANSACTIONS_SQL, None),
    ("column_info", profiling.COLUMN_INFO_SQL, ["column"]),
    ("profile_table", profiling.PROFILE_TABLE_SQL, ["column"]),
    ("booking_delay_profile", profiling.BOOKING_DELAY_PROFILE_SQL, ["month_year"]),
    ("refresh_history_lookup", history.HISTORY_LOOKUP_WITH_MONTHS_SQL, ["user_id"]),
]

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    d = scale_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql, key):
    data_dir, con = scale
    assert_same(getattr(jobs, name)(spark, data_dir), con, sql, key)
