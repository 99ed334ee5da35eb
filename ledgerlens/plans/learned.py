"""Flow estimates learned from the training panel: the current month, the next one, and their settings.

Each flow has three models, for the lower bound, the middle and the upper bound of
its monthly total (:mod:`ledgerlens.operators.boosting`).  They are stored as
tables: one row for each node of a tree, and the ordered list of features.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.boosting import (
    Goal, Settings, Trees, add_estimates, fit_quantiles, quantile_losses,
)
from ledgerlens.operators.features import feature_value
from ledgerlens.operators.scoring import (
    FLOWS, PREDICTION_ESTIMATES, PREFIX, SUFFIX, MissingFeaturesError,
)
from ledgerlens.operators.flows import flow_totals_from_cents
from ledgerlens.operators.history import history_lookup
from ledgerlens.plans.panel import HISTORY_COLUMNS, TARGETS, join_training_panel
from ledgerlens.plans.serving import publish_predictions, serving_frame
from ledgerlens.session import path_exists
from ledgerlens.sources.bundle import (
    check_parts, read_scoring_inputs, write_manifest, write_scoring_inputs,
)
from ledgerlens.sources.storage import write_table
from ledgerlens.sources.vocab import Vocabulary, load_vocabulary

TRAINED_PARTS = ("types", "mcc_groups", "history_lookup", "features", "trees")
ALL_EARLIER = 1200  # months: what a serving row's history covers, too

LEVELS = {"lo": 0.05, "point": 0.5, "hi": 0.95}
NEXT_TARGETS = {flow: f"next_{PREFIX[flow]}" for flow in FLOWS}

CANDIDATES = (Settings(trees=4, depth=2, rate=0.6), Settings(trees=6, depth=3, rate=0.5),
              Settings(trees=10, depth=4, rate=0.4))


def panel_features(vocab: Vocabulary) -> list[str]:
    """Names of all features of a panel or serving row; the month's own totals are none."""
    return [*vocab.feature_names(), *HISTORY_COLUMNS, "is_new_customer"]


def with_feature_array(rows: DataFrame, vocab: Vocabulary, names: list[str]) -> DataFrame:
    """Adds ``features``, the named values in order."""
    values = {name: feature_value(name, vocab, rows.columns) for name in names}
    missing = [name for name, value in values.items() if value is None]
    if missing:
        raise MissingFeaturesError(f"features of the models are missing: {missing}")
    return rows.withColumn("features", F.array(*[value.cast("double") for value in values.values()]))


@dataclass(frozen=True)
class FlowQuantiles:
    """Three models for each flow and the features that they read."""

    features: list[str]
    models: dict[str, dict[str, Trees]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes ``path/features`` and ``path/trees``."""
        names = [(flow, i, name) for flow in FLOWS for i, name in enumerate(self.features)]
        write_table(spark.createDataFrame(names, "flow string, position int, feature string").coalesce(1),
                    f"{path}/features")
        nodes = []
        for flow, own in self.models.items():
            for model, trees in own.items():
                nodes.append((flow, model, -1, 0, None, None, trees.base))
                for t, (features, cuts, values) in enumerate(zip(trees.features, trees.cuts, trees.values)):
                    nodes += [(flow, model, t, k, self.features[f], float(cut), None)
                              for k, (f, cut) in enumerate(zip(features, cuts))]
                    nodes += [(flow, model, t, len(cuts) + k, None, None, float(v)) for k, v in enumerate(values)]
        write_table(spark.createDataFrame(
            nodes, "flow string, model string, tree int, node int, feature string, cut double, value double")
            .coalesce(1), f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlowQuantiles:
        """Reads what :meth:`save` wrote; fails naming a missing part, flow or model."""
        for part in ("features", "trees"):
            if not path_exists(spark, f"{path}/{part}/_SUCCESS"):
                raise FileNotFoundError(f"no {part} of flow models at {path}")
        listed = spark.read.parquet(f"{path}/features").where(F.col("flow") == FLOWS[0]).orderBy("position").collect()
        features = [r.feature for r in listed]
        nodes = spark.read.parquet(f"{path}/trees").orderBy("flow", "model", "tree", "node").collect()
        models: dict[str, dict[str, Trees]] = {}
        for flow in FLOWS:
            for model in LEVELS:
                own = [r for r in nodes if (r.flow, r.model) == (flow, model)]
                if not own:
                    raise ValueError(f"no model {model} of {flow} at {path}")
                trees = own[-1].tree + 1
                inner, leaves = [r for r in own if r.feature is not None], [r.value for r in own[1:] if r.feature is None]
                models.setdefault(flow, {})[model] = Trees(
                    own[0].value, np.array([features.index(r.feature) for r in inner], np.int64).reshape(trees, -1),
                    np.array([r.cut for r in inner]).reshape(trees, -1), np.array(leaves).reshape(trees, -1))
        return cls(features, models)

    def apply(self, rows: DataFrame, vocab: Vocabulary, keep: tuple[str, ...]) -> DataFrame:
        """``keep`` and the six estimates, from each row's own features; bounds never cross."""
        found = add_estimates(with_feature_array(rows, vocab, self.features),
                              {flow: [self.models[flow][model] for model in LEVELS] for flow in FLOWS})
        named = {PREFIX[flow] + SUFFIX[model]: f"{flow}_{i}" for flow in FLOWS for i, model in enumerate(LEVELS)}
        return found.select(*keep, *[F.col(named[name]).alias(name) for name in PREDICTION_ESTIMATES])


def fit_flow_quantiles(rows: DataFrame, vocab: Vocabulary, features: list[str], before: dt.date, folder: str,
                       targets: dict[str, str] = PREFIX, settings: Settings = Settings()) -> FlowQuantiles:
    """Fits all models on rows of months before ``before``; ``folder`` takes the rows' bins."""
    goals = {(flow, model): Goal(targets[flow], level, before, settings)
             for flow in FLOWS for model, level in LEVELS.items()}
    found = iter(fit_quantiles(with_feature_array(rows, vocab, features), list(goals.values()), folder))
    return FlowQuantiles(features, {flow: {model: next(found) for model in LEVELS} for flow in FLOWS})


def with_next_totals(panel: DataFrame, last: dt.date) -> DataFrame:
    """Adds the totals of the following calendar month: 0 without a row, null after ``last``."""
    order = Window.partitionBy("user_id").orderBy("month_year")
    follows = F.lead("month_year").over(order) == F.add_months("month_year", 1)
    return panel.withColumns({
        f"next_{total}": F.when(F.col("month_year") >= F.lit(last), None)
        .when(follows, F.lead(total).over(order)).otherwise(0.0) for total in TARGETS})


def monthly_flow_forecast(tx: DataFrame, vocab: Vocabulary, month: dt.date, out_dir: str,
                          settings: Settings = Settings()) -> DataFrame:
    """Forecasts the month after ``month`` for every customer active in ``month``.

    The models learn each month's totals from the row of the month before it,
    whose own totals are features here.  Transactions after ``month`` are dropped
    before anything else, so none can reach an estimate.  Writes the panel, and the
    models, which are read back for the forecast, under ``out_dir``.
    """
    spark, following = tx.sparkSession, (month + dt.timedelta(days=32)).replace(day=1)
    known = tx.where(F.col("transaction_date") < F.lit(following))
    write_table(with_next_totals(join_training_panel(known, vocab), month), f"{out_dir}/panel")
    panel = spark.read.parquet(f"{out_dir}/panel")
    fit_flow_quantiles(panel, vocab, [*panel_features(vocab), *TARGETS], month, f"{out_dir}/bins",
                       NEXT_TARGETS, settings).save(spark, f"{out_dir}/models")
    models = FlowQuantiles.load(spark, f"{out_dir}/models")
    rows = (panel.where(F.col("month_year") == F.lit(month))
            .withColumn("forecast_month", F.lit(following)))
    return models.apply(rows, vocab, ("user_id", "forecast_month"))


def quantile_flow_models(tx: DataFrame, vocab: Vocabulary, cutoff: dt.date, out_dir: str,
                         settings: Settings = Settings()) -> DataFrame:
    """Fits the models on panel rows before ``cutoff`` and estimates all later rows.

    Writes the panel and the models, which are read back for the estimates, under
    ``out_dir``.
    """
    spark = tx.sparkSession
    write_table(join_training_panel(tx, vocab), f"{out_dir}/panel")
    panel = spark.read.parquet(f"{out_dir}/panel")
    fit_flow_quantiles(panel, vocab, panel_features(vocab), cutoff, f"{out_dir}/bins",
                       settings=settings).save(spark, f"{out_dir}/models")
    models = FlowQuantiles.load(spark, f"{out_dir}/models")
    return models.apply(panel.where(F.col("month_year") >= F.lit(cutoff)), vocab, ("user_id", "month_year"))


def tune_flow_models(tx: DataFrame, vocab: Vocabulary, months: list[dt.date], out_dir: str,
                     candidates: tuple[Settings, ...] = CANDIDATES) -> DataFrame:
    """Judges settings on months that the models have not seen, and marks each flow's best.

    Every candidate is fitted once for each of ``months``, on the months before it,
    and judged on that month: ``loss`` is the mean quantile loss over the three
    levels, on the scale on which the models learn.  The best candidate of a flow
    has the lowest mean over the months; the earlier one among equals.  One row for
    each flow, candidate and month.
    """
    spark = tx.sparkSession
    write_table(join_training_panel(tx, vocab), f"{out_dir}/panel")
    panel = with_feature_array(spark.read.parquet(f"{out_dir}/panel"), vocab, panel_features(vocab))
    tried = [(flow, i, month) for flow in FLOWS for i in range(len(candidates)) for month in months]
    goals = [Goal(PREFIX[flow], level, month, candidates[i]) for flow, i, month in tried for level in LEVELS.values()]
    losses = quantile_losses(panel, goals, fit_quantiles(panel, goals, f"{out_dir}/bins"))
    judged = {key: (losses[k * len(LEVELS)][0], float(np.mean([x for _, x in losses[k * len(LEVELS):(k + 1) * len(LEVELS)]])))
              for k, key in enumerate(tried)}

    def mean_loss(flow: str, i: int) -> float:
        known = [judged[flow, i, month][1] for month in months if judged[flow, i, month][0]]
        return float(np.mean(known)) if known else float("inf")

    best = {flow: min(range(len(candidates)), key=lambda i: mean_loss(flow, i)) for flow in FLOWS}
    rows = [(flow, i, own.trees, own.depth, own.rate, own.least_rows, month, judged[flow, i, month][0],
             judged[flow, i, month][1] if judged[flow, i, month][0] else None, best[flow] == i)
            for flow, i, month in tried for own in (candidates[i],)]
    return spark.createDataFrame(rows, "flow string, candidate int, trees int, depth int, rate double, "
                                       "least_rows int, month_year date, n_rows bigint, loss double, is_best boolean")


@dataclass(frozen=True)
class TrainedBundle:
    """All that scoring a month with fitted models needs."""

    vocabulary: Vocabulary
    history: DataFrame
    models: FlowQuantiles


def save_trained_bundle(path: str, types: DataFrame, mcc_groups: DataFrame, history: DataFrame,
                        models: FlowQuantiles) -> None:
    """Writes all parts to a new folder inside ``path``, then the manifest that names it.

    Until then an earlier bundle at ``path`` stays in force, so a stopped save never
    leaves a mixture of two.
    """
    spark, version = types.sparkSession, f"parts-{uuid.uuid4().hex}"
    write_scoring_inputs(f"{path}/{version}", types, mcc_groups, history)
    models.save(spark, f"{path}/{version}")
    write_manifest(spark, path, {"folder": version, "parts": list(TRAINED_PARTS)})


def load_trained_bundle(spark: SparkSession, path: str) -> TrainedBundle:
    """Loads the bundle in force at ``path``; fails naming any part that is missing."""
    check_parts(spark, path, ["manifest"])
    parts = f"{path}/{json.loads(spark.read.json(f'{path}/manifest').first()['manifest'])['folder']}"
    check_parts(spark, parts, TRAINED_PARTS)
    return TrainedBundle(*read_scoring_inputs(spark, parts), FlowQuantiles.load(spark, parts))


def train_bundle(tx: DataFrame, types: DataFrame, mcc_groups: DataFrame, month: dt.date, path: str,
                 out_dir: str, settings: Settings = Settings()) -> None:
    """Fits the models on months before ``month`` and saves them as a bundle at ``path``.

    Training rows carry the mean of all earlier months, as serving rows do.
    """
    vocab, earlier = load_vocabulary(types, mcc_groups), tx.where(F.col("transaction_date") < F.lit(month))
    write_table(join_training_panel(earlier, vocab, ALL_EARLIER), f"{out_dir}/panel")
    panel = tx.sparkSession.read.parquet(f"{out_dir}/panel")
    models = fit_flow_quantiles(panel, vocab, panel_features(vocab), month, f"{out_dir}/bins", settings=settings)
    save_trained_bundle(path, types, mcc_groups, history_lookup(earlier, vocab), models)


def score_month(tx: DataFrame, bundle: TrainedBundle, month: dt.date) -> DataFrame:
    """Estimates and actual totals of every customer active in ``month``."""
    rows = flow_totals_from_cents(serving_frame(tx, bundle.vocabulary, month, bundle.history))
    return bundle.models.apply(rows, bundle.vocabulary, ("user_id", "is_new_customer", *TARGETS)).select(
        "user_id", "is_new_customer", *PREDICTION_ESTIMATES, *TARGETS)


def train_serve_evaluate(tx: DataFrame, types: DataFrame, mcc_groups: DataFrame, month: dt.date, out_dir: str,
                         settings: Settings = Settings()) -> DataFrame:
    """Trains on the months before ``month``, then scores and evaluates it from the stored bundle.

    Under ``out_dir``: the ``bundle``, the ``predictions`` and the ``report``.
    """
    train_bundle(tx, types, mcc_groups, month, f"{out_dir}/bundle", f"{out_dir}/training", settings)
    bundle = load_trained_bundle(tx.sparkSession, f"{out_dir}/bundle")
    return publish_predictions(score_month(tx, bundle, month), out_dir)
