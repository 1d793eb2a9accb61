"""Where jobs keep intermediate and output data, and how they cut lineage.

Both come from the session: the cluster names a shared folder in ``spark.checkpoint.dir``.
Intermediate tables go there (never to a machine-local folder, which would not survive the loss of
an executor). Job outputs go under ``spark.salescope.workDir`` when set, else under a
``salescope`` folder inside the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.salescope.workDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")


def work_dir(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{shared_dir(spark)}/salescope"
    return "/".join([base.rstrip("/"), *parts])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class Intermediates:
    """Tables that a job computes once for several of its own readers.

    They are needed until the job's result is written. Used as a context manager, it removes them
    then, also when the job fails; each has a folder of its own that no other run knows.
    """

    def __init__(self) -> None:
        self._stored: list[tuple[SparkSession, str]] = []
        self._cached: list[DataFrame] = []
        self._dealt: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame, how: str = "parquet") -> DataFrame:
        """``df`` computed once. ``parquet`` writes it to the shared work folder and reads it back:
        this cuts the lineage, survives executor loss and lets each reader take only its columns.
        ``persist`` caches it in executor memory and disk; ``none`` leaves it lazy."""
        if how == "parquet":
            path = work_dir(df.sparkSession, "intermediate", uuid.uuid4().hex)
            self._stored.append((df.sparkSession, path))
            df.write.parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)
        if how == "persist":
            cached = df.persist()
            cached.count()
            self._cached.append(cached)
            return cached
        if how == "none":
            return df
        raise ValueError(f"unknown materialisation {how!r}")

    def store_dealt(self, df: DataFrame, key: str, parts: int) -> DataFrame:
        """``df`` computed once and dealt out by ``key`` into the buckets of a table in the shared work
        folder. What readers group or join by that key needs no shuffle, and each of their tasks has
        one bucket to hold in memory, however large the whole is."""
        spark, name = df.sparkSession, f"intermediate_{uuid.uuid4().hex}"
        path = work_dir(spark, "intermediate", name)
        self._stored.append((spark, path))
        self._dealt.append((spark, name))
        df.repartition(parts, key).write.bucketBy(parts, key).option("path", path).saveAsTable(name, format="parquet")
        return spark.table(name)

    def remove(self) -> None:
        for spark, name in self._dealt:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        for spark, path in self._stored:
            files, folder = file_system(spark, path)
            files.delete(folder, True)
        for cached in self._cached:
            cached.unpersist()
        self._stored, self._cached, self._dealt = [], [], []

    def __enter__(self) -> Intermediates:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
