"""Column expressions for directions, flows and calendar months.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  The direction lookup is a literal map over the type
vocabulary: an exact, case- and space-sensitive match where a null or
unknown type gives null.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.sources.vocab import Vocabulary

AMOUNT = "amount_internal_currency"

# The direction values that select a flow; any other value selects neither.
INFLOW_DIRECTION = "In"
OUTFLOW_DIRECTION = "Out"


def _literal_map(pairs) -> Column:
    items = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))
    if not items:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*items)


def direction_expr(vocab: Vocabulary, type_col: str = "transaction_type") -> Column:
    """The vocabulary direction of the exactly equal type; null when unknown or null."""
    return F.try_element_at(_literal_map(vocab.direction_of.items()), F.col(type_col))


def type_index_expr(vocab: Vocabulary, type_col: str = "transaction_type") -> Column:
    """1-based vocabulary position of the type; null when unknown or null."""
    pairs = [(t, i + 1) for i, t in enumerate(vocab.types)]
    items = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))
    return F.try_element_at(F.create_map(*items), F.col(type_col)) if items else F.lit(None).cast("int")


def in_flow_expr(direction: Column, amount: Column | None = None) -> Column:
    """The amount when the direction is exactly 'In', else 0; signs kept."""
    amount = F.col(AMOUNT) if amount is None else amount
    return F.when(direction == F.lit(INFLOW_DIRECTION), amount).otherwise(F.lit(0).cast(amount_type()))


def out_flow_expr(direction: Column, amount: Column | None = None) -> Column:
    """The amount when the direction is exactly 'Out', else 0; signs kept."""
    amount = F.col(AMOUNT) if amount is None else amount
    return F.when(direction == F.lit(OUTFLOW_DIRECTION), amount).otherwise(F.lit(0).cast(amount_type()))


def amount_type() -> str:
    return "decimal(18,2)"


def month_start(date_col: str | Column = "transaction_date") -> Column:
    """First day of the calendar month, as a date; null dates give null."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")


def month_label_dash(month: Column) -> Column:
    return F.date_format(month, "yyyy-MM")


def month_label_compact(month: Column) -> Column:
    return F.date_format(month, "yyyyMM")


def cents(amount: Column | None = None) -> Column:
    """The amount as an exact whole number of cents (bigint).

    Spark sums ``decimal(18,2)`` values as ``decimal(28,2)``, which needs
    arbitrary-precision arithmetic per row; :func:`sum_cents` does not.
    """
    amount = F.col(AMOUNT) if amount is None else amount
    return (amount * F.lit(100)).cast("bigint")


# Amounts are summed in two parts, split at this bit, so that neither sum can
# overflow for any amount below 8.8e12 rows and a total of 9.6e22.
LOW_BITS = 20


def _sums_of_parts(cents_col: Column) -> tuple[Column, Column]:
    return (F.sum(F.shiftright(cents_col, LOW_BITS)),
            F.sum(cents_col.bitwiseAND(F.lit((1 << LOW_BITS) - 1))))


def sum_cents(cents_col: Column) -> Column:
    """Exact sum of cents, as ``decimal(28,0)``; nothing to sum gives null."""
    high, low = _sums_of_parts(cents_col)
    return (high.cast("decimal(20,0)") * F.lit(1 << LOW_BITS) + low).cast("decimal(28,0)")


def sum_cents_rounded(cents_col: Column) -> Column:
    """Sum of cents as a double: exact up to 2^53, then rounded; independent of row order."""
    high, low = _sums_of_parts(cents_col)
    return high.cast("double") * F.lit(float(1 << LOW_BITS)) + low.cast("double")


def cents_to_double(col: Column | str) -> Column:
    """A sum of cents as a double amount."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double") / F.lit(100.0)


def in_cents_expr(direction: Column) -> Column:
    """Inflow of the row in cents: the amount when the direction is exactly 'In', else 0."""
    return F.when(direction == F.lit(INFLOW_DIRECTION), cents()).otherwise(F.lit(0).cast("bigint"))


def out_cents_expr(direction: Column) -> Column:
    """Outflow of the row in cents: the amount when the direction is exactly 'Out', else 0."""
    return F.when(direction == F.lit(OUTFLOW_DIRECTION), cents()).otherwise(F.lit(0).cast("bigint"))


def cents_sum_as_double(col: Column) -> Column:
    """Exact sum of cents as an amount; nothing to sum gives 0."""
    return F.coalesce(cents_to_double(sum_cents(col)), F.lit(0.0))
