"""Append-only versioned tables with a commit log.

Incremental jobs keep their state as a series of immutable table versions.
Each step writes its new version into a fresh folder and then appends one
commit row to the log; a version counts only once its commit row exists.
A step that stops half way leaves an uncommitted folder that is never read,
so a restarted job simply redoes that step.  Nothing is ever overwritten or
deleted.  The log has one row per step, so reading it is cheap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import path_exists


def read_log(spark: SparkSession, root: str) -> list[dict]:
    """Committed entries in commit order; empty when nothing is committed yet.

    A log that exists but cannot be read raises, so a damaged store never
    looks like a new one.
    """
    if not path_exists(spark, f"{root}/_log"):
        return []
    rows = spark.read.schema("entry string").option("mode", "FAILFAST").json(f"{root}/_log").collect()
    entries = [json.loads(r["entry"]) for r in rows if r["entry"]]
    return sorted(entries, key=lambda e: e["seq"])


def new_version_path(root: str, kind: str) -> str:
    return f"{root}/{kind}/v-{uuid.uuid4().hex}"


def commit(spark: SparkSession, root: str, entry: dict, log: list[dict] | None = None) -> dict:
    """Appends one commit row; ``entry`` gains the next sequence number.

    ``log`` is the committed log as the caller last read it; it saves a reread.
    """
    return commit_many(spark, root, [entry], log)[0]


def commit_many(spark: SparkSession, root: str, entries: list[dict],
                log: list[dict] | None = None) -> list[dict]:
    """Appends several commit rows in one write: all of them count, or none."""
    log = read_log(spark, root) if log is None else log
    first = (log[-1]["seq"] + 1) if log else 1
    entries = [{**e, "seq": first + i} for i, e in enumerate(entries)]
    df = spark.createDataFrame([(json.dumps(e, sort_keys=True),) for e in entries],
                               "entry string")
    df.coalesce(1).write.mode("append").json(f"{root}/_log")
    if log is not None:
        log.extend(entries)
    return entries


def latest(entries: list[dict], **match) -> dict | None:
    """The last committed entry whose fields equal ``match``."""
    for e in reversed(entries):
        if all(e.get(k) == v for k, v in match.items()):
            return e
    return None


def write_version(df: DataFrame, root: str, kind: str) -> str:
    path = new_version_path(root, kind)
    df.write.parquet(path)
    return path
