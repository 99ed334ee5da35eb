"""Linear flow scorers stored as (flow, model, position, feature, weight) rows.

For each flow ('inflow', 'outflow') and model ('point', 'lo', 'hi') an
estimate is the sum of weight times feature value over the model's rows,
where ``intercept`` has value 1, booleans count as 1 or 0 and a null value
counts as 0.  The weights are model parameters, bounded by the number of
features, so they are collected once and compiled into one built-in Column
expression per estimate: scoring never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import feature_value
from ledgerlens.sources.vocab import Vocabulary

FLOWS = ("inflow", "outflow")
MODELS = ("point", "lo", "hi")
PREFIX = {"inflow": "in_flow_sum", "outflow": "out_flow_sum"}
SUFFIX = {"point": "_pred", "lo": "_pred_lo", "hi": "_pred_hi"}
INTERCEPT = "intercept"
MAX_COEFFICIENT_ROWS = 100_000


class ScorerError(ValueError):
    """The stored weights are inconsistent."""


class MissingFeaturesError(ValueError):
    """A stored feature list names features the feature rows do not produce."""


@dataclass(frozen=True)
class Scorer:
    """Ordered feature lists and weights per flow and model."""

    features: dict[str, list[str]]
    weights: dict[tuple[str, str], list[float]]

    def feature_names(self) -> set[str]:
        return {f for names in self.features.values() for f in names if f != INTERCEPT}

    def rows(self) -> list[tuple[str, str, int, str, float]]:
        out = []
        for (flow, model), ws in sorted(self.weights.items()):
            for pos, (name, w) in enumerate(zip(self.features[flow], ws)):
                out.append((flow, model, pos, name, w))
        return out


def load_scorer(coefficients: DataFrame) -> Scorer:
    """Validate and collect the stored weights.

    Rows repeated unchanged collapse to one; two different rows for the
    same (flow, model, position) raise.  Every model of a flow must list the
    same features in the same positions.
    """
    rows = (coefficients.select("flow", "model", "position", "feature", "weight").distinct()
            .limit(MAX_COEFFICIENT_ROWS + 1).collect())
    if len(rows) > MAX_COEFFICIENT_ROWS:
        raise ScorerError(f"more than {MAX_COEFFICIENT_ROWS} coefficient rows")
    by_key: dict[tuple[str, str], dict[int, tuple[str, float]]] = {}
    for r in rows:
        slot = by_key.setdefault((r["flow"], r["model"]), {})
        if r["position"] in slot:
            raise ScorerError(f"conflicting rows for {r['flow']}/{r['model']} "
                              f"position {r['position']}")
        slot[r["position"]] = (r["feature"], float(r["weight"]))
    features: dict[str, list[str]] = {}
    weights: dict[tuple[str, str], list[float]] = {}
    for (flow, model), slot in by_key.items():
        positions = sorted(slot)
        if positions != list(range(len(positions))):
            raise ScorerError(f"{flow}/{model} positions are not 0..n-1: {positions}")
        names = [slot[p][0] for p in positions]
        if flow in features and features[flow] != names:
            raise ScorerError(f"models of {flow} list different features")
        features[flow] = names
        weights[(flow, model)] = [slot[p][1] for p in positions]
    return Scorer(features, weights)


def missing_features(columns: list[str], vocab: Vocabulary, scorer: Scorer) -> list[str]:
    """Stored feature names that address no value of a feature row."""
    return sorted(n for n in scorer.feature_names()
                  if feature_value(n, vocab, columns) is None)


def check_features(features: DataFrame, vocab: Vocabulary, scorer: Scorer) -> None:
    """Raise, naming them, if any stored feature is not produced."""
    missing = missing_features(features.columns, vocab, scorer)
    if missing:
        raise MissingFeaturesError(f"features listed by the scorer are missing: {missing}")


def estimate_expr(scorer: Scorer, flow: str, model: str, vocab: Vocabulary,
                  columns: list[str]) -> Column:
    """The estimate of one flow and model as a single Column expression."""
    total: Column | None = None
    for name, w in zip(scorer.features[flow], scorer.weights[(flow, model)]):
        if name == INTERCEPT:
            term = F.lit(w)
        else:
            value = feature_value(name, vocab, columns)
            if value is None:
                raise MissingFeaturesError(f"feature {name!r} is missing")
            term = F.lit(w) * F.coalesce(value.cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def estimate_columns(scorer: Scorer, vocab: Vocabulary, columns: list[str],
                     models=MODELS) -> dict[str, Column]:
    """Estimate columns, named like ``in_flow_sum_pred_lo``, for every flow and model."""
    out = {}
    for flow in FLOWS:
        for model in models:
            out[PREFIX[flow] + SUFFIX[model]] = estimate_expr(scorer, flow, model, vocab, columns)
    return out


def predict_point(features: DataFrame, scorer: Scorer, vocab: Vocabulary) -> DataFrame:
    """user_id, is_new_customer and the two point estimates."""
    check_features(features, vocab, scorer)
    est = estimate_columns(scorer, vocab, features.columns, ("point",))
    return features.select("user_id", "is_new_customer",
                           *[c.alias(n) for n, c in est.items()])


PREDICTION_ESTIMATES = ["in_flow_sum_pred", "in_flow_sum_pred_lo", "in_flow_sum_pred_hi",
                        "out_flow_sum_pred", "out_flow_sum_pred_lo", "out_flow_sum_pred_hi"]


def predict_bounds(features: DataFrame, scorer: Scorer, vocab: Vocabulary,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """user_id, is_new_customer and all six estimates; bounds neither ordered nor clipped."""
    check_features(features, vocab, scorer)
    est = estimate_columns(scorer, vocab, features.columns)
    return features.select("user_id", *keep, "is_new_customer",
                           *[est[n].alias(n) for n in PREDICTION_ESTIMATES])


def select_model_features(features: DataFrame, scorer: Scorer, vocab: Vocabulary,
                          model: str = "point") -> DataFrame:
    """(user_id, flow, position, feature, value): each flow's features in stored order."""
    check_features(features, vocab, scorer)
    items = []
    for flow in FLOWS:
        for pos, name in enumerate(scorer.features.get(flow, [])):
            if name == INTERCEPT:
                continue
            value = feature_value(name, vocab, features.columns).cast("double")
            items.append(F.struct(F.lit(flow).alias("flow"), F.lit(pos).alias("position"),
                                  F.lit(name).alias("feature"), value.alias("value")))
    return features.select("user_id", F.inline(F.array(*items)))


def explain_point(features: DataFrame, scorer: Scorer, vocab: Vocabulary) -> DataFrame:
    """What each term adds to each customer's point estimates, next to its mean over all customers.

    One row for each customer, flow and position.  A customer's contributions to a
    flow add up to the point estimate.  ``features`` is read twice, so it should be
    a stored table.
    """
    check_features(features, vocab, scorer)
    terms = []
    for flow in FLOWS:
        for position, (name, weight) in enumerate(zip(scorer.features[flow], scorer.weights[(flow, "point")])):
            value = (F.lit(1.0) if name == INTERCEPT else
                     F.coalesce(feature_value(name, vocab, features.columns).cast("double"), F.lit(0.0)))
            terms.append((flow, position, name, value, F.lit(weight) * value))
    means = features.agg(*[F.avg(term[-1]).alias(str(i)) for i, term in enumerate(terms)]).first()
    items = [F.struct(F.lit(flow).alias("flow"), F.lit(position).alias("position"), F.lit(name).alias("feature"),
                      value.alias("value"), added.alias("contribution"),
                      F.lit(mean).cast("double").alias("average_contribution"))
             for (flow, position, name, value, added), mean in zip(terms, means)]
    return features.select("user_id", F.inline(F.array(*items)))
