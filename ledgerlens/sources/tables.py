"""Readers for the input tables, bound by column name with declared types.

A table is read by name, never by position: extra columns are ignored and a
missing required column fails with its name.  Values are cast to the declared
type, so CSV exports and Parquet tables give the same DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the transaction feed, in table order.
TRANSACTION_COLUMNS: dict[str, str] = {
    "row_idx": "bigint",
    "user_id": "bigint",
    "transaction_date": "date",
    "booked_at": "timestamp",
    "transaction_type": "string",
    "mcc_group": "int",
    "amount_internal_currency": "decimal(18,2)",
    "direction": "string",
    "booking_text": "string",
}

# The columns the cash-flow jobs cannot run without.
REQUIRED_TRANSACTION_COLUMNS = (
    "user_id", "transaction_date", "transaction_type", "mcc_group",
    "amount_internal_currency",
)

TYPE_COLUMNS: dict[str, str] = {
    "type_id": "int", "type": "string", "direction": "string", "description": "string",
}

MCC_COLUMNS: dict[str, str] = {"mcc_group": "int", "explanation": "string"}

COEFFICIENT_COLUMNS: dict[str, str] = {
    "flow": "string", "model": "string", "position": "int", "feature": "string",
    "weight": "double",
}

PREDICTION_COLUMNS: dict[str, str] = {
    "user_id": "bigint",
    "is_new_customer": "boolean",
    "in_flow_sum_pred": "double",
    "in_flow_sum_pred_lo": "double",
    "in_flow_sum_pred_hi": "double",
    "out_flow_sum_pred": "double",
    "out_flow_sum_pred_lo": "double",
    "out_flow_sum_pred_hi": "double",
    "in_flow_sum": "double",
    "out_flow_sum": "double",
}

LOOKUP_COLUMNS: dict[str, str] = {
    "user_id": "bigint",
    "prev_monthly_in_flow_avg": "double",
    "prev_monthly_out_flow_avg": "double",
}


# Null marker of CSV files this library writes; an empty string stays distinct from it.
CSV_NULL = "\\N"

# Texts that count as missing in CSV input.
CSV_NULL_TOKENS = ("", "NA", CSV_NULL)


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def _readable(col: Column, typed: Column, name: str, sql_type: str) -> Column:
    """``typed``, or an error that names the column and the text that is no such value."""
    message = F.concat(F.lit(f"column {name}: not a value of type {sql_type}: "), col)
    return F.when(typed.isNull() & (F.trim(col) != ""), F.raise_error(message).cast(sql_type)).otherwise(typed)


def _typed(name: str, sql_type: str, source_type: str) -> Column:
    col = F.col(f"`{name}`")
    # Integers written as "3.0" by a float-typed export cast through double.
    if sql_type in ("int", "bigint") and source_type == "string":
        number = col.try_cast("double")
        whole = F.when(number == F.floor(number), number.try_cast(sql_type))
        return _readable(col, F.coalesce(col.try_cast(sql_type), whole), name, sql_type)
    if source_type == "string" and sql_type != "string":
        typed = _readable(col, col.try_cast(sql_type), name, sql_type)
        return F.nanvl(typed, F.lit(None).cast(sql_type)) if sql_type in ("double", "float") else typed
    typed = col.try_cast(sql_type) if source_type == "string" else col.cast(sql_type)
    if sql_type in ("double", "float"):
        # A NaN is a missing value, as null is.
        typed = F.nanvl(typed, F.lit(None).cast(sql_type))
    return typed


def bind_columns(df: DataFrame, columns: Mapping[str, str],
                 required: tuple[str, ...] | None = None,
                 table: str = "table") -> DataFrame:
    """Select ``columns`` by name and cast them to their declared types.

    Columns listed in ``columns`` but not in ``required`` are filled with
    typed nulls when absent.  Missing required columns raise, naming them.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    needed = tuple(columns) if required is None else required
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {missing}")
    out = []
    for name, sql_type in columns.items():
        if name in present:
            out.append(_typed(name, sql_type, present[name]).alias(name))
        else:
            out.append(F.lit(None).cast(sql_type).alias(name))
    return df.select(*out)


def read_any(spark: SparkSession, path: str, fmt: str | None = None,
             null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Read a Parquet, CSV or JSON table; the format follows the suffix by default.

    CSV is read with a header, quoted fields may span lines, and the texts
    in ``null_tokens`` count as missing.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else
                  "json" if path.rstrip("/").endswith(".json") else "parquet")
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("multiLine", True).option("escape", '"').csv(path))
        tokens = [t for t in null_tokens if t != ""]
        if tokens:
            df = df.select(*[
                F.when(F.col(f"`{c}`").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                for c in df.columns
            ])
        return df
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None,
                      null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """The transaction feed with declared types; columns beyond the declared ones are dropped."""
    raw = read_any(spark, path, fmt, null_tokens)
    return bind_columns(raw, TRANSACTION_COLUMNS, REQUIRED_TRANSACTION_COLUMNS,
                        table="transactions")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export of the feed whose customer ids are text; only empty fields are missing."""
    raw = read_any(spark, path, "csv", null_tokens=())
    filled = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    return bind_columns(filled, TRANSACTION_COLUMNS | {"user_id": "string"}, REQUIRED_TRANSACTION_COLUMNS,
                        table="transactions")


def read_predictions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A saved predictions table, by column name; every prediction column is required."""
    return bind_columns(read_any(spark, path, fmt), PREDICTION_COLUMNS, table="predictions")


def read_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A stored per-customer history lookup."""
    return bind_columns(read_any(spark, path, fmt), LOOKUP_COLUMNS, table="history lookup")


def read_types(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return bind_columns(read_any(spark, path, fmt), TYPE_COLUMNS,
                        ("type_id", "type", "direction"), table="transaction types")


def read_mcc_groups(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return bind_columns(read_any(spark, path, fmt), MCC_COLUMNS, ("mcc_group",),
                        table="mcc groups")


def read_coefficients(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return bind_columns(read_any(spark, path, fmt), COEFFICIENT_COLUMNS,
                        table="flow model coefficients")
