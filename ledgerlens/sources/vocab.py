"""Type and merchant-group vocabularies.

The vocabularies fix the feature schema before any job runs: one count and
one share per transaction type, in ascending ``type_id`` order, and one per
merchant category group, in ascending code order, plus the null group.  Both
are small dimension tables, collected once behind a size check, validated,
and turned into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The type vocabulary: one row per distinct type.
TYPE_DIMENSION_SQL = "SELECT DISTINCT type_id, type, direction FROM transaction_types"

# The merchant-group vocabulary: one row per distinct code.
MCC_DIMENSION_SQL = "SELECT DISTINCT mcc_group, explanation FROM mcc_groups"

# A vocabulary becomes one array element per entry in every feature row, so
# it must stay small; this bounds what is collected to the driver.
MAX_VOCABULARY = 5000
MAX_CONFLICTS = 20  # conflicting keys that an error names


class VocabularyError(ValueError):
    """A dimension table lists conflicting entries."""


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise VocabularyError(f"the {what} vocabulary has more than {MAX_VOCABULARY} entries")
    return rows


def _type_rows(types: DataFrame) -> list:
    """Distinct type rows in type_id order, validated; one small bounded collect."""
    rows = _bounded_rows(types.select("type_id", "type", "direction").where(
        F.col("type").isNotNull() & F.col("type_id").isNotNull()).distinct(), "type")
    conflicts = []
    for key, label in (("type", "type"), ("type_id", "type_id")):
        seen: dict = {}
        for r in rows:
            seen.setdefault(r[key], []).append(r)
        conflicts += [f"{label} {k}" for k, v in seen.items() if len(v) > 1]
    if conflicts:
        raise VocabularyError("conflicting transaction types: " + ", ".join(sorted(conflicts)))
    return sorted(rows, key=lambda r: r["type_id"])


def _mcc_rows(groups: DataFrame) -> list:
    rows = _bounded_rows(groups.select("mcc_group", "explanation").where(
        F.col("mcc_group").isNotNull()).distinct(), "merchant group")
    seen: dict = {}
    for r in rows:
        seen.setdefault(r["mcc_group"], []).append(r)
    conflicts = sorted(str(k) for k, v in seen.items() if len(v) > 1)
    if conflicts:
        raise VocabularyError("conflicting merchant groups: " + ", ".join(conflicts))
    return sorted(rows, key=lambda r: r["mcc_group"])


def _reject_repeats(rows: DataFrame, keys: list[str], what: str) -> None:
    """Fails if distinct ``rows`` hold a key more than once; names the first ones."""
    conflicts = [f"{key} {r[key]}" for key in keys for r in
                 rows.groupBy(key).count().where(F.col("count") > 1).orderBy(key).limit(MAX_CONFLICTS).collect()]
    if conflicts:
        raise VocabularyError(f"conflicting {what}: " + ", ".join(conflicts))


def type_dimension(types: DataFrame) -> DataFrame:
    """Distinct (type_id, type, direction) rows in type_id order; conflicting repeats fail.

    Rows repeated unchanged collapse to one.  A type with two directions or
    two ids, or an id given to two types, raises :class:`VocabularyError`.
    Values are kept exactly as stored.
    """
    rows = types.select("type_id", "type", "direction").where(
        F.col("type").isNotNull() & F.col("type_id").isNotNull()).distinct()
    _reject_repeats(rows, ["type", "type_id"], "transaction types")
    return rows.orderBy("type_id")


def mcc_dimension(groups: DataFrame) -> DataFrame:
    """Distinct (mcc_group, explanation) rows in ascending code order.

    A code listed with two different explanations raises
    :class:`VocabularyError`; unchanged repeats collapse to one.
    """
    rows = groups.select("mcc_group", "explanation").where(F.col("mcc_group").isNotNull()).distinct()
    _reject_repeats(rows, ["mcc_group"], "merchant groups")
    return rows.orderBy("mcc_group")


@dataclass(frozen=True)
class Vocabulary:
    """The ordered type and merchant-group vocabularies of the feature schema."""

    types: tuple[str, ...]
    directions: tuple[str, ...]
    mcc_groups: tuple[int, ...]

    @property
    def direction_of(self) -> dict[str, str]:
        return dict(zip(self.types, self.directions))

    def type_count_names(self) -> list[str]:
        return [f"ttype_{t}_count" for t in self.types]

    def type_share_names(self) -> list[str]:
        return [f"ttype_{t}_share" for t in self.types]

    def mcc_labels(self) -> list[str]:
        return [str(g) for g in self.mcc_groups] + ["nan"]

    def mcc_count_names(self) -> list[str]:
        return [f"mcc_{g}_count" for g in self.mcc_labels()]

    def mcc_share_names(self) -> list[str]:
        return [f"mcc_{g}_share" for g in self.mcc_labels()]

    def feature_names(self) -> list[str]:
        """Every activity feature name, in panel column order."""
        return (self.type_count_names() + self.type_share_names() + self.mcc_count_names()
                + self.mcc_share_names() + ["num_ttypes_seen", "num_mcc_groups_seen"])

    def check_names(self) -> None:
        """Reject vocabularies whose feature names would collide.

        Spark resolves names case-insensitively by default, so names that
        differ only by case collide too.
        """
        names = self.feature_names()
        seen: dict[str, str] = {}
        clashes = []
        for name in names:
            key = name.lower()
            if key in seen:
                clashes.append((seen[key], name))
            seen[key] = name
        if clashes:
            raise VocabularyError(f"feature names collide: {clashes[:10]}")


def load_vocabulary(types: DataFrame, groups: DataFrame) -> Vocabulary:
    """Validate both dimensions and collect them, behind a size check."""
    type_rows, mcc_rows = _type_rows(types), _mcc_rows(groups)
    vocab = Vocabulary(
        types=tuple(r["type"] for r in type_rows),
        directions=tuple(r["direction"] for r in type_rows),
        mcc_groups=tuple(int(r["mcc_group"]) for r in mcc_rows),
    )
    vocab.check_names()
    return vocab
