"""Reading input tables and keeping intermediate ones on the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.plans.runtime import shared_dir

#: Rows turned into Python objects at once; bounds a worker's memory.
ROWS_AT_ONCE = 1000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, what: str) -> str:
    """A fresh path on the shared folder named by ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/corpus/{what}-{uuid.uuid4().hex}"


#: Has Spark drop a query's shuffle files as soon as the query ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed once, its
    lineage cut, and still there when an executor is lost. Nothing needs its shuffle files then, so
    that an operator of many steps doesn't keep those of all of them on the executors' disks."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, what)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [text or "" for text in batch.column(column).to_pylist()]
