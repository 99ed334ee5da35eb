"""Writing and rereading tables.

Tables are written with Spark's writers only; a rerun that targets the same
folder replaces it with ``mode("overwrite")``.  Rereads bind columns by name
with declared types, so a table written as CSV comes back with the types it
was written with.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import list_names, touch
from ledgerlens.sources.tables import CSV_NULL, bind_columns

# Marker file in every folder this library writes.  A folder is only ever
# replaced when it carries the marker or holds no visible files, so a rerun
# replaces the library's own earlier output and never anything else.
OUTPUT_MARKER = "_LEDGERLENS_OUTPUT"


class ForeignOutputError(FileExistsError):
    """An output folder exists and was not written by this library."""


def claim_output(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent, empty of visible files, or marked as ours."""
    names = list_names(spark, path)
    visible = [n for n in names if not n.startswith(("_", "."))]
    if visible and OUTPUT_MARKER not in names:
        raise ForeignOutputError(f"{path} holds files this library did not write; "
                                 "choose another output folder")


def mark_output(spark: SparkSession, path: str) -> None:
    touch(spark, f"{path}/{OUTPUT_MARKER}")

# CSV options that keep text exactly as written: Spark trims values on
# write by default.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": CSV_NULL,
    "escapeQuotes": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": CSV_NULL,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = (), dynamic: bool = False) -> str:
    """Write ``df`` to ``path``, replacing what an earlier run of this library wrote there.

    With ``dynamic`` only the partitions present in ``df`` are replaced.  A
    folder holding files this library did not write raises
    :class:`ForeignOutputError` instead of being replaced.
    """
    spark = df.sparkSession
    claim_output(spark, path)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    mark_output(spark, path)
    return path


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str],
               fmt: str = "parquet", table: str = "table") -> DataFrame:
    """Reread a written table by column name with the declared types."""
    if fmt == "csv":
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    elif fmt == "json":
        raw = spark.read.json(path)
    else:
        raw = spark.read.parquet(path)
    return bind_columns(raw, columns, table=table)


def schema_of(df: DataFrame) -> dict[str, str]:
    """Column name -> SQL type name, in column order."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}
