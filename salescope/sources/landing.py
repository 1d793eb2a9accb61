"""Loading raw landing files into a clean table and a quarantine, resumably.

Files are read with their table's declared schema (never inferred). Each line gets a
rejection reason or none; accepted lines go to the clean table unchanged, rejected lines
go to the quarantine with their reason. Every input line lands exactly once, in one of the
two.

Resuming: a run reads only files not yet recorded in the ledger (the commit records of the
output), writes both outputs into a new batch folder, and then commits one record naming
the batch folder and the files it holds, each with its size and time of change. A run that stops
before its commit leaves an unreferenced folder and no record, so the next run loads those files
again into a new folder: no file is lost and none is counted twice. Readers only read committed
folders. A file that was rewritten under its old name is loaded again, and its lines from
before no longer count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.dates import is_valid_date_key
from salescope.plans import tables
from salescope.sources.tables import SCHEMAS, Sources

REASON = "reason"


def known_customer_keys(src: Sources) -> DataFrame:
    """customer_key of every customer row, flagged, for a left join (broadcast when small)."""
    return src.small("landing:customer_keys", lambda: src.table("dim_customer")
                     .select("customer_key").distinct().withColumn("_known", F.lit(True)),
                     ("dim_customer",))


def with_customer_check(src: Sources, lines: DataFrame) -> DataFrame:
    return lines.join(known_customer_keys(src), "customer_key", "left")


def sales_reason(date_key: str = "invoice_date_key") -> Column:
    """Why an invoice line is rejected, or NULL: bad date key first, then unknown customer."""
    return (F.when(~is_valid_date_key(date_key), F.lit("bad_date_key"))
            .when(F.col("_known").isNull(), F.lit("unknown_customer")))


def order_reason() -> Column:
    """Why an order line is rejected, or NULL: date key, customer, then unreadable flags."""
    flags_ok = (F.coalesce(F.col("quote_flag").isin("Y", "N"), F.lit(False))
                & F.coalesce(F.col("project_quote_flag").isin("0", "1"), F.lit(False)))
    return (F.when(~is_valid_date_key("order_date_key"), F.lit("bad_date_key"))
            .when(F.col("_known").isNull(), F.lit("unknown_customer"))
            .when(~flags_ok, F.lit("bad_flag")))


def classify(src: Sources, lines: DataFrame, table: str) -> DataFrame:
    """The lines with a ``reason`` column (NULL for accepted lines), all other columns kept."""
    reason = sales_reason() if table == "fact_sales" else order_reason()
    return with_customer_check(src, lines).select(*lines.columns, reason.alias(REASON))


@dataclass(frozen=True)
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    files_loaded: list[str]


def data_files(spark: SparkSession, paths: list[str]) -> list[Row]:
    """The data files under some paths: path, the file's name in its lines' metadata (``file``), and
    its size and time of change (``version``)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .load(paths).select("path", F.col("_metadata.file_path").alias("file"),
                                F.concat_ws("@", "length", F.unix_micros("modificationTime")).alias("version")).collect())


@dataclass(frozen=True)
class Ledger:
    """What was loaded: the committed batches, and for each file its version and its batch."""

    batches: list[str]
    files: dict[str, tuple[str, str]]
    replaced: list[tuple[str, str]]


def read_ledger(spark: SparkSession, root: str) -> Ledger:
    batches, files, replaced = [], {}, []
    for commit in tables.read_commits(spark, root):
        batch = commit.meta["batch"]
        batches.append(batch)
        for file, version in commit.meta["files"].items():
            if file in files:
                replaced.append((files[file][1], file))
            files[file] = version, batch
    return Ledger(batches, files, replaced)


#: The file that a line came from, by the path it was loaded under.
FILE = "_file"


def _batch_schema(table: str) -> T.StructType:
    fields = [*SCHEMAS[table].fields, T.StructField(REASON, T.StringType()), T.StructField(FILE, T.StringType()),
              T.StructField("batch", T.StringType()), T.StructField("accepted", T.BooleanType())]
    return T.StructType(fields)


def read_ingested(spark: SparkSession, root: str, table: str) -> IngestResult:
    """The clean table and the quarantine as committed so far."""
    ledger = read_ledger(spark, root)
    columns = [f.name for f in SCHEMAS[table].fields]
    if ledger.batches:
        lines = (spark.read.schema(_batch_schema(table)).option("basePath", f"{root}/batches")
                 .parquet(*(f"{root}/batches/batch={batch}" for batch in ledger.batches)))
    else:
        lines = spark.createDataFrame([], _batch_schema(table))
    if ledger.replaced:
        lines = lines.join(spark.createDataFrame(ledger.replaced, f"batch string, {FILE} string"), ["batch", FILE], "left_anti")
    clean = lines.where(F.col("accepted")).select(*columns)
    quarantine = lines.where(~F.col("accepted")).select(*columns, REASON)
    return IngestResult(clean, quarantine, sorted(ledger.files))


def ingest_files(src: Sources, paths: list[str], table: str, root: str,
                 classify_lines: Callable[[Sources, DataFrame, str], DataFrame] = classify) -> IngestResult:
    """Load the files of ``table`` under ``paths`` that are new or were rewritten into the clean
    table and quarantine at ``root``, then return both as committed.

    The batch is partitioned by ``accepted``: the clean table and the quarantine are the two
    partitions, so readers of either one only read its folder. Each is written by itself, as one
    partitioned write would first sort all lines of a task by ``accepted``, in memory.
    """
    spark = src.spark
    loaded = read_ledger(spark, root).files
    pending = [found for found in data_files(spark, paths) if loaded.get(found.file, ("",))[0] != found.version]
    if pending:
        lines = spark.read.schema(SCHEMAS[table]).parquet(*(found.path for found in pending)).withColumn(FILE, F.col("_metadata.file_path"))
        tagged = classify_lines(src, lines, table)
        batch = uuid.uuid4().hex
        for accepted, part in (("true", F.col(REASON).isNull()), ("false", F.col(REASON).isNotNull())):
            tagged.where(part).write.mode("errorifexists").parquet(f"{root}/batches/batch={batch}/accepted={accepted}")
        previous = tables.current_commit(spark, root)
        seq = 1 if previous is None else previous.seq + 1
        tables.commit(spark, root, seq, batch, {"batch": batch, "files": {found.file: found.version for found in pending}})
    return read_ingested(spark, root, table)
