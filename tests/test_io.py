"""Sources, sinks and failure modes: round trips, missing columns, conflicts, bundles."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import spark_rows
from ledgerlens import jobs
from ledgerlens.operators import scoring
from ledgerlens.plans import serving
from ledgerlens.sources import bundle, storage, tables
from ledgerlens.sources.vocab import VocabularyError, mcc_dimension, type_dimension


def test_csv_round_trip_keeps_text_exact(spark, scratch):
    # Made-up booking texts with the awkward cases: spaces, empty, quotes, newline.
    rows = [(1, "  padded  "), (2, ""), (3, None), (4, 'say "hi", ok'), (5, "two\nlines"),
            (6, "ümlaut")]
    df = spark.createDataFrame(rows, "row_idx bigint, booking_text string")
    path = storage.write_table(df.coalesce(1), f"{scratch}/csv", fmt="csv")
    back = storage.read_table(spark, path, {"row_idx": "bigint", "booking_text": "string"},
                              fmt="csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_transactions_bind_by_name_and_fail_naming_missing(spark, scratch):
    df = spark.createDataFrame([("x", 1, "2016-07-01", "CARD", "3.0", "1.50")],
                               "extra string, user_id long, transaction_date string, "
                               "transaction_type string, mcc_group string, "
                               "amount_internal_currency string")
    df.write.option("header", True).csv(f"{scratch}/tx")
    tx = tables.read_transactions(spark, f"{scratch}/tx", fmt="csv").first()
    assert tx["mcc_group"] == 3 and str(tx["amount_internal_currency"]) == "1.50"
    assert tx["transaction_date"] == dt.date(2016, 7, 1) and tx["row_idx"] is None
    df.drop("transaction_type").write.option("header", True).csv(f"{scratch}/tx2")
    with pytest.raises(tables.MissingColumnsError, match="transaction_type"):
        tables.read_transactions(spark, f"{scratch}/tx2", fmt="csv")


def test_saved_predictions_require_every_column(spark, sf001, scratch):
    preds = jobs.saved_predictions(spark, sf001).drop("out_flow_sum_pred_hi")
    preds.write.parquet(f"{scratch}/preds")
    with pytest.raises(tables.MissingColumnsError, match="out_flow_sum_pred_hi"):
        tables.read_predictions(spark, f"{scratch}/preds")


def test_conflicting_vocabularies_fail(spark):
    types = spark.createDataFrame([(1, "A", "In", "x"), (1, "A", "In", "x"), (2, "A", "Out", "y")],
                                  "type_id int, type string, direction string, description string")
    with pytest.raises(VocabularyError, match="type A"):
        type_dimension(types)
    same_id = spark.createDataFrame([(1, "A", "In", "x"), (1, "B", "In", "x")],
                                    "type_id int, type string, direction string, description string")
    with pytest.raises(VocabularyError, match="type_id 1"):
        type_dimension(same_id)
    groups = spark.createDataFrame([(1, "a"), (1, "b")], "mcc_group int, explanation string")
    with pytest.raises(VocabularyError):
        mcc_dimension(groups)
    ok = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "mcc_group int, explanation string")
    assert mcc_dimension(ok).count() == 2


def test_dimensions_of_any_size(spark):
    many = spark.range(6000).selectExpr("int(id) mcc_group", "'x' explanation")
    assert mcc_dimension(many.union(many)).count() == 6000
    types = spark.range(6000).selectExpr("int(id) type_id", "string(id) type", "'In' direction")
    assert type_dimension(types.union(types)).count() == 6000


def test_repeated_type_rows_collapse(spark, odd):
    dim = jobs.type_dimension(spark, odd).collect()
    assert len(dim) == len({r["type"] for r in dim})
    assert [r["type_id"] for r in dim] == sorted(r["type_id"] for r in dim)


def test_scorer_fails_naming_missing_features(spark, sf001):
    v = jobs.load_vocabulary(spark, sf001)
    sc = jobs.scorer(spark, sf001)
    feats = serving.serving_features(jobs.transactions(spark, sf001), v, jobs.BATCH_MONTH)
    with pytest.raises(scoring.MissingFeaturesError, match="prev_monthly_in_flow_avg"):
        scoring.check_features(feats.drop("prev_monthly_in_flow_avg"), v, sc)
    bad = scoring.Scorer({"inflow": ["intercept", "ttype_NOPE_count"]},
                         {("inflow", "point"): [1.0, 2.0]})
    with pytest.raises(scoring.MissingFeaturesError, match="ttype_NOPE_count"):
        scoring.check_features(feats, v, bad)


def test_conflicting_weights_fail(spark):
    coef = spark.createDataFrame([("inflow", "point", 0, "intercept", 1.0),
                                  ("inflow", "point", 0, "intercept", 2.0)],
                                 "flow string, model string, position int, feature string, "
                                 "weight double")
    with pytest.raises(scoring.ScorerError):
        scoring.load_scorer(coef)


def test_bundle_round_trip_scores_identically(spark, sf001, scratch):
    tx = jobs.transactions(spark, sf001)
    v = jobs.load_vocabulary(spark, sf001)
    hist = jobs.history_lookup(spark, sf001)
    path = bundle.save_bundle(f"{scratch}/bundle", jobs.type_table(spark, sf001),
                              jobs.mcc_table(spark, sf001), hist, jobs.coefficient_table(spark, sf001))
    loaded = bundle.load_bundle(spark, path)
    assert loaded.vocabulary == v
    before = serving.score_batch(tx, v, jobs.scorer(spark, sf001), jobs.BATCH_MONTH, hist)
    after = serving.score_batch(tx, loaded.vocabulary, loaded.scorer, jobs.BATCH_MONTH,
                                loaded.history)
    assert sorted(spark_rows(before)[1]) == sorted(spark_rows(after)[1])


def test_bundle_missing_part_fails(spark, sf001, scratch):
    path = f"{scratch}/partial"
    storage.write_table(jobs.type_table(spark, sf001), f"{path}/types")
    with pytest.raises(bundle.BundleError, match="mcc_groups"):
        bundle.load_bundle(spark, path)
    with pytest.raises(bundle.BundleError, match="no model bundle"):
        bundle.load_bundle(spark, f"{scratch}/absent")


def test_batch_predict_writes_report_and_reruns(spark, sf001, scratch):
    tx = jobs.transactions(spark, sf001)
    v = jobs.load_vocabulary(spark, sf001)
    sc = jobs.scorer(spark, sf001)
    out = f"{scratch}/batch"
    first = sorted(spark_rows(serving.batch_predict(tx, v, sc, jobs.BATCH_MONTH, out))[1])
    second = sorted(spark_rows(serving.batch_predict(tx, v, sc, jobs.BATCH_MONTH, out))[1])
    assert first == second
    report = f"{out}/report"
    for part in ("inflow_eval_metrics", "outflow_eval_metrics", "bound_size_stats",
                 "predicted_vs_actual", "residuals", "summary"):
        assert os.path.exists(f"{report}/{part}/_SUCCESS"), part


def test_ingest_quarantines_and_preserves_multiset(spark, odd, scratch):
    from ledgerlens.plans import ingest
    out = ingest.ingest_transactions(spark, tables.table_path(odd, "bank_transactions"),
                                     f"{scratch}/ingest")
    raw = jobs.transactions(spark, odd)
    kept, bad = out["transactions"], out["quarantine"]
    assert kept.count() + bad.count() == raw.count()
    assert bad.where("user_id IS NOT NULL AND transaction_date IS NOT NULL").count() == 0
    restored = kept.drop("month_year").unionByName(bad.drop("reason"))
    assert restored.exceptAll(raw).count() == 0 and raw.exceptAll(restored).count() == 0


def test_sample_is_seeded_and_partition_free(spark, sf001):
    from ledgerlens.operators import sampling
    frame = jobs.distinct_users(spark, sf001)
    a = {r[0] for r in sampling.sample_users(frame, 50, seed=1).collect()}
    b = {r[0] for r in sampling.sample_users(frame.repartition(3), 50, seed=1).collect()}
    c = {r[0] for r in sampling.sample_users(frame, 50, seed=2).collect()}
    assert a == b and len(a) == 50 and a != c
    total = frame.count()
    assert sampling.sample_users(frame, total + 10).count() == total


def test_batch_predict_from_files(spark, sf001, scratch):
    from ledgerlens.operators import sampling

    tx = jobs.transactions(spark, sf001)
    july = sampling.month_rows(tx, jobs.BATCH_MONTH)
    export = storage.write_table(july.coalesce(1), f"{scratch}/export", fmt="csv")
    hist = jobs.history_lookup(spark, sf001)
    path = bundle.save_bundle(f"{scratch}/bundle", jobs.type_table(spark, sf001),
                              jobs.mcc_table(spark, sf001), hist,
                              jobs.coefficient_table(spark, sf001))
    got = serving.batch_predict_files(spark, export, path, f"{scratch}/out", fmt="csv")
    want = serving.score_batch(tx, jobs.load_vocabulary(spark, sf001), jobs.scorer(spark, sf001),
                               jobs.BATCH_MONTH, hist)
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(want)[1])
    assert os.path.exists(f"{scratch}/out/report/summary/_SUCCESS")


def test_outputs_replace_only_what_the_library_wrote(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    path = storage.write_table(df, f"{scratch}/own")
    storage.write_table(df.union(df), path)
    assert spark.read.parquet(path).count() == 2
    foreign = f"{scratch}/foreign"
    os.makedirs(foreign)
    # A made-up file standing for data someone else keeps in the folder.
    with open(f"{foreign}/keep.txt", "w", encoding="utf-8") as fh:
        fh.write("not ours")
    with pytest.raises(storage.ForeignOutputError):
        storage.write_table(df, foreign)
    assert os.path.exists(f"{foreign}/keep.txt")
