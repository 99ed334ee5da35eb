"""The model bundle: everything batch scoring needs, in one folder.

A bundle holds both vocabularies with their order, the history lookup, and
each flow's ordered feature list with its weight sets, each part as its own
Parquet table, plus a manifest naming the parts.  Loading checks every part
first and fails naming the missing ones, so a half-written bundle never
scores.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.scoring import Scorer, load_scorer
from ledgerlens.session import path_exists
from ledgerlens.sources.storage import read_table, write_table
from ledgerlens.sources.tables import LOOKUP_COLUMNS
from ledgerlens.sources.vocab import Vocabulary, load_vocabulary, mcc_dimension, type_dimension

BUNDLE_FORMAT = 1

# The scorer weights a reloaded bundle must hold.
MODEL_BUNDLE_WEIGHTS_SQL = ("SELECT DISTINCT flow, model, position, feature, weight "
                            "FROM flow_model_coefficients")
PARTS = ("types", "mcc_groups", "history_lookup", "features", "weights")


class BundleError(FileNotFoundError):
    """A bundle or one of its parts is missing."""


@dataclass
class Bundle:
    vocabulary: Vocabulary
    history: DataFrame
    scorer: Scorer
    weights: DataFrame


def save_bundle(path: str, types: DataFrame, mcc_groups: DataFrame, history: DataFrame,
                coefficients: DataFrame) -> str:
    """Writes every part, then the manifest; a rerun replaces the bundle's parts."""
    spark = types.sparkSession
    coef = coefficients.select("flow", "model", "position", "feature", "weight").distinct()
    write_scoring_inputs(path, types, mcc_groups, history)
    write_table(coef.where(F.col("model") == "point").select("flow", "position", "feature")
                .coalesce(1), f"{path}/features")
    write_table(coef.select("flow", "model", "position", "weight").coalesce(1),
                f"{path}/weights")
    write_manifest(spark, path, {"format": BUNDLE_FORMAT, "parts": list(PARTS)})
    return path


def write_scoring_inputs(path: str, types: DataFrame, mcc_groups: DataFrame, history: DataFrame) -> None:
    """The parts of every bundle: both vocabularies and the history lookup."""
    write_table(type_dimension(types).coalesce(1), f"{path}/types")
    write_table(mcc_dimension(mcc_groups).coalesce(1), f"{path}/mcc_groups")
    write_table(history.select(*LOOKUP_COLUMNS), f"{path}/history_lookup")


def read_scoring_inputs(spark: SparkSession, path: str) -> tuple[Vocabulary, DataFrame]:
    vocab = load_vocabulary(spark.read.parquet(f"{path}/types"), spark.read.parquet(f"{path}/mcc_groups"))
    return vocab, read_table(spark, f"{path}/history_lookup", LOOKUP_COLUMNS, table="history lookup")


def write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    write_table(spark.createDataFrame([(json.dumps(content),)], "manifest string").coalesce(1),
                f"{path}/manifest", fmt="json")


def check_parts(spark: SparkSession, path: str, parts: Iterable[str]) -> None:
    """Raises :class:`BundleError` naming the parts that are missing."""
    if not path_exists(spark, path):
        raise BundleError(f"no model bundle at {path}")
    missing = [part for part in parts if not path_exists(spark, f"{path}/{part}/_SUCCESS")]
    if missing:
        raise BundleError(f"model bundle at {path} is missing parts: {missing}")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Loads a bundle; raises :class:`BundleError` naming any missing part."""
    check_parts(spark, path, (*PARTS, "manifest"))
    vocab, history = read_scoring_inputs(spark, path)
    features = spark.read.parquet(f"{path}/features")
    weights = (spark.read.parquet(f"{path}/weights")
               .join(features, ["flow", "position"], "left")
               .select("flow", "model", "position", "feature", "weight"))
    return Bundle(vocab, history, load_scorer(weights), weights)
