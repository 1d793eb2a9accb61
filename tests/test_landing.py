"""Loading landing files: every line lands once, reruns are no-ops, stops lose nothing."""

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salescope.sources import landing
from salescope.sources.tables import SCHEMAS, read_sources, table_path
from tests.compare import _norm


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="landing-")


def _split_files(spark, root, folder):
    """The invoice lines split into two files by load time (as two deliveries would arrive)."""
    sales = read_sources(spark, root).table("fact_sales")
    first, second = f"{folder}/part1", f"{folder}/part2"
    sales.where(F.col("load_ts") < "2024-01-01").write.parquet(first)
    sales.where(~(F.col("load_ts") < "2024-01-01")).write.parquet(second)
    return first, second


@pytest.mark.parametrize("table", ["fact_sales", "fact_orders"])
def test_every_line_lands_once(spark, sf001, out_dir, table):
    src = read_sources(spark, sf001)
    result = landing.ingest_files(src, [table_path(sf001, table)], table, out_dir)
    cols = [f.name for f in SCHEMAS[table].fields]
    both = result.clean.unionByName(result.quarantine.drop("reason"))
    assert _rows(both, cols) == _rows(src.table(table), cols)
    assert result.quarantine.where(F.col("reason").isNull()).count() == 0


def test_lines_are_not_sorted_to_be_set_apart(spark, sf001, out_dir, monkeypatch):
    def partitioned(*_):
        raise AssertionError("a partitioned write sorts all lines of a task in memory")
    monkeypatch.setattr(DataFrameWriter, "partitionBy", partitioned)
    result = landing.ingest_files(read_sources(spark, sf001), [table_path(sf001, "fact_sales")], "fact_sales", out_dir)
    assert result.clean.count() > result.quarantine.count() > 0


def test_rerun_is_a_no_op_and_new_files_load_alone(spark, sf001, out_dir):
    src = read_sources(spark, sf001)
    first, second = _split_files(spark, sf001, tempfile.mkdtemp(prefix="deliveries-"))
    cols = [f.name for f in SCHEMAS["fact_sales"].fields]
    one = landing.ingest_files(src, [first], "fact_sales", f"{out_dir}/t")
    n_first = one.clean.count() + one.quarantine.count()
    again = landing.ingest_files(src, [first], "fact_sales", f"{out_dir}/t")
    assert again.clean.count() + again.quarantine.count() == n_first
    both = landing.ingest_files(src, [first, second], "fact_sales", f"{out_dir}/t")
    total = both.clean.unionByName(both.quarantine.drop("reason"))
    assert _rows(total, cols) == _rows(src.table("fact_sales"), cols)


def test_stop_before_commit_loses_and_doubles_nothing(spark, sf001, out_dir):
    src = read_sources(spark, sf001)
    path = table_path(sf001, "fact_sales")
    root = f"{out_dir}/t"
    # A run that wrote its batch folder but stopped before committing it.
    lines = spark.read.schema(SCHEMAS["fact_sales"]).parquet(path)
    (landing.classify(src, lines, "fact_sales").withColumn("accepted", F.col("reason").isNull())
     .write.partitionBy("accepted").parquet(f"{root}/batches/interrupted"))
    assert landing.read_ingested(spark, root, "fact_sales").clean.count() == 0
    result = landing.ingest_files(src, [path], "fact_sales", root)
    assert result.clean.count() + result.quarantine.count() == src.table("fact_sales").count()
    assert os.path.isdir(f"{root}/batches/interrupted")


def test_rewritten_file_replaces_its_lines(spark, sf001, out_dir):
    """A delivery corrected under its old name counts once, as it is now; the other file stays."""
    src = read_sources(spark, sf001)
    first, second = _split_files(spark, sf001, f"{out_dir}/some deliveries")
    landing.ingest_files(src, [first, second], "fact_sales", f"{out_dir}/t")
    name, = (name for name in os.listdir(first) if name.startswith("part-"))
    corrected = f"{out_dir}/corrected"
    (spark.read.parquet(first).withColumn("qty_shipped", F.lit(7).cast("long")).limit(50).coalesce(1).write.parquet(corrected))
    part, = (part for part in os.listdir(corrected) if part.startswith("part-"))
    shutil.copy(f"{corrected}/{part}", f"{first}/{name}")
    os.path.exists(f"{first}/.{name}.crc") and os.remove(f"{first}/.{name}.crc")
    again = landing.ingest_files(src, [first, second], "fact_sales", f"{out_dir}/t")
    cols = [f.name for f in SCHEMAS["fact_sales"].fields]
    expected = spark.read.parquet(corrected).unionByName(spark.read.parquet(second))
    assert _rows(again.clean.unionByName(again.quarantine.drop("reason")), cols) == _rows(expected, cols)
