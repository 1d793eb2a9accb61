"""The consolidated report of two origins, its lookup, and loading files that arrive later."""

import os

import pytest

from salescope.plans import jobs
from salescope.sources.tables import read_table


@pytest.fixture(scope="module")
def published(spark, sf0001):
    return jobs.consolidated_report(spark, sf0001)


def test_rows_of_both_origins(spark, sf0001, published):
    other = spark.read.parquet(os.path.join(sf0001, "external_report.parquet"))
    origins = {row.origin: row["count"] for row in published.groupBy("origin").count().collect()}
    assert origins.pop("HARM") == other.count() and len(origins) == 1
    kept = published.where("origin = 'HARM'").selectExpr("ship_to_id", "customer_id", "legacy_customer", "to_json(spend)")
    expected = other.selectExpr("ship_to_id", "account", "customer_num", "to_json(spend)")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_lookup_equals_a_selection(spark, sf0001, published):
    known = published.groupBy("ship_to_id").count().orderBy("count", ascending=False).first()
    assert jobs.ship_to_lookup(spark, sf0001, known.ship_to_id).count() == known["count"]
    assert jobs.ship_to_lookup(spark, sf0001, "no such ship-to").count() == 0


def test_a_file_added_later_is_loaded(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "fact_sales")
    root = str(tmp_path)
    for name in ("dim_customer", "dim_fiscaldates"):
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    bad = lines.limit(40).selectExpr("* EXCEPT (invoice_date_key)", "'00000000' AS invoice_date_key").select(lines.columns)
    bad.coalesce(1).write.parquet(f"{root}/fact_sales.parquet")
    assert jobs.ingest_sales_files(spark, root).count() == 40
    bad.limit(5).coalesce(1).write.mode("append").parquet(f"{root}/fact_sales.parquet")
    assert jobs.ingest_sales_files(spark, root).count() == 45
    assert jobs.ingest_sales_files(spark, root).count() == 45
