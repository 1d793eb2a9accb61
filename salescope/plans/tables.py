"""Versioned tables: publish a new version in one step, read the current one.

Parquet has no transactions and an overwrite deletes the old files before the new ones
exist, so readers could see an empty or half-written table. Instead every publish writes a
fresh, never-reused version directory and then adds one small commit record naming it:

    <root>/versions/<version>/part-*.parquet
    <root>/_commits/<seq>/part-*.txt        (one JSON line: version, seq, extra metadata)

The commit record is written by a Spark job, whose output only appears at job commit, so a
reader either sees the old version or the new one. A run that stops before its commit
leaves an unreferenced version directory and changes nothing; rerunning simply publishes
again. Commit sequence numbers are never reused: a second writer racing for the same
number fails on the existing directory instead of overwriting it. They have no gaps, so the
newest record is found by asking for a few numbers, however many records there are.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescope.plans.runtime import file_system

SEQ_WIDTH = 12


@dataclass(frozen=True)
class Commit:
    seq: int
    version: str
    meta: dict = field(default_factory=dict)


def _root(path: str) -> str:
    return path.rstrip("/")


def _parsed(line: str) -> Commit:
    record = json.loads(line)
    return Commit(seq=int(record["seq"]), version=record["version"], meta=record.get("meta", {}))


def record_path(root: str, seq: int) -> str:
    return f"{_root(root)}/_commits/{seq:0{SEQ_WIDTH}d}"


def read_commits(spark: SparkSession, root: str) -> list[Commit]:
    """All commit records of a table, oldest first (empty when nothing was published)."""
    try:
        lines = spark.read.text(f"{_root(root)}/_commits/*/part-*").collect()
    except AnalysisException:
        return []
    return sorted((_parsed(line["value"]) for line in lines), key=lambda c: c.seq)


def _last_seq(spark: SparkSession, root: str) -> int:
    """The highest number with a record folder: doubled until there is none, then halved in."""
    def exists(seq: int) -> bool:
        files, path = file_system(spark, record_path(root, seq))
        return files.exists(path)

    low, high = 0, 1
    while exists(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if exists(middle) else (low, middle)
    return low


def current_commit(spark: SparkSession, root: str) -> Commit | None:
    """The newest commit, or None when nothing was published. A record still being written has a
    folder but no line yet; the one before it counts."""
    for seq in range(_last_seq(spark, root), 0, -1):
        if lines := spark.read.text(record_path(root, seq)).collect():
            return _parsed(lines[0]["value"])
    return None


def version_path(root: str, version: str) -> str:
    return f"{_root(root)}/versions/{version}"


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a published table, or None if nothing was published yet."""
    commit = current_commit(spark, root)
    if commit is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, commit.version))


def commit(spark: SparkSession, root: str, seq: int, version: str, meta: dict) -> Commit:
    """Add commit record ``seq`` naming ``version``; fails if that record already exists."""
    record = json.dumps({"seq": seq, "version": version, "meta": meta}, sort_keys=True)
    (spark.createDataFrame([(record,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(record_path(root, seq)))
    return Commit(seq=seq, version=version, meta=meta)


def publish(df: DataFrame, root: str, meta: dict | None = None,
            partition_cols: list[str] | None = None) -> Commit:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    spark = df.sparkSession
    previous = current_commit(spark, root)
    seq = 1 if previous is None else previous.seq + 1
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{seq:0{SEQ_WIDTH}d}-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(version_path(root, version))
    return commit(spark, root, seq, version, meta or {})


def append(df: DataFrame, root: str, meta: dict | None = None) -> Commit:
    """Add the rows of ``df`` to the table at ``root`` without rewriting what it holds: its newest
    record lists the folders that make it up. Read such a table with ``read_appended``."""
    spark = df.sparkSession
    previous = current_commit(spark, root)
    seq = 1 if previous is None else previous.seq + 1
    version = f"{seq:0{SEQ_WIDTH}d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version_path(root, version))
    parts = [*(previous.meta["parts"] if previous else []), version]
    return commit(spark, root, seq, version, (meta or {}) | {"parts": parts})


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows appended to a table so far."""
    newest = current_commit(spark, root)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(version_path(root, part) for part in newest.meta["parts"]))


def publish_together(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write several tables as one new version and make them current in one step, so that readers
    never see some of one run and some of another. Returns them as published."""
    spark = next(iter(frames.values())).sparkSession
    previous = current_commit(spark, root)
    seq = 1 if previous is None else previous.seq + 1
    version = f"{seq:0{SEQ_WIDTH}d}-{uuid.uuid4().hex[:8]}"
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{version_path(root, version)}/{name}")
    commit(spark, root, seq, version, {"tables": list(frames)})
    return read_together(spark, root)


def read_together(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current version of the tables that were published together at ``root``."""
    newest = current_commit(spark, root)
    return {name: spark.read.parquet(f"{version_path(root, newest.version)}/{name}") for name in newest.meta["tables"]} if newest else {}


def upsert(changed: DataFrame, root: str, keys: list[str], meta: dict | None = None) -> Commit:
    """Replace the rows of ``changed``'s keys in the table at ``root`` (adding new keys) and
    publish the result as a new version. Keys match NULL-safely.

    Without a table format that rewrites single files, an upsert rewrites the table; it
    stays one atomic step for readers.
    """
    spark = changed.sparkSession
    current = read_current(spark, root)
    if current is None:
        merged = changed
    else:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(changed[k])
            cond = c if cond is None else cond & c
        merged = current.join(changed, cond, "left_anti").unionByName(changed.select(*current.columns))
    return publish(merged, root, meta)
