"""The nested report: schema, row set, section contents, element order and publishing."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import rankings, trends
from salescope.plans import jobs, report, tables
from salescope.plans.runtime import work_dir
from salescope.sources.tables import read_sources
from tests.compare import _norm

LIST = ("array<struct<tf:string,cat:string,vendor:string,item:string,itemdesc:string,"
        "slscy:decimal(18,2),slspy:decimal(18,2),slsvar:decimal(18,2),qtycy:bigint,qtypy:bigint>>")
QUOTE = ("array<struct<tf:string,dt:date,city:string,state:string,ordernbr:string,tknby:string,"
         "amount:decimal(18,2)>>")
EXPECTED_DDL = (
    "origin string, customer_id string, ship_to_id string, legacy_customer string, "
    "cust_data array<struct<custnum:string,custname:string,established:date,lastpurchased:date,"
    "credit:decimal(18,2),creditterms:string,pastdue:decimal(18,2),freightterms:string>>, "
    "spend array<struct<tf:string,cat:string,cy:decimal(18,2),py:decimal(18,2)>>, "
    "orders array<struct<tf:string,cat:string,cy:bigint,py:bigint>>, "
    "trend array<struct<tf:string,cat:string,dt:int,cy:decimal(18,2),py:decimal(18,2)>>, "
    "cat array<struct<tf:string,cat:string,catdesc:string,cy:decimal(18,2),py:decimal(18,2)>>, "
    "rcat array<struct<tf:string,cat:string,rcatdesc:string,cy:decimal(18,2),py:decimal(18,2)>>, "
    "vendors array<struct<tf:string,cat:string,vendor:string,slscy:decimal(18,2),slspy:decimal(18,2),"
    "slsvar:decimal(18,2),qtycy:bigint,qtypy:bigint>>, "
    f"item_sls {LIST}, item_qty {LIST}, returns {LIST}, quotes {QUOTE}, projects {QUOTE}, "
    "tf array<struct<key:string,value:string>>, category array<struct<key:string,value:string>>")


def _shape(dt: T.DataType):
    """Names and types only (nullability differs between a computed and a read-back table)."""
    if isinstance(dt, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    return dt.simpleString()


@pytest.fixture(scope="module")
def published(spark, sf001):
    return jobs.customer_sales_report(spark, sf001).cache()


def test_schema_is_the_published_shape(spark, published):
    expected = spark.createDataFrame([], EXPECTED_DDL).schema
    assert _shape(published.schema) == _shape(expected)


def test_one_row_per_active_ship_to(published, inputs):
    active = inputs.customers
    ids = [r["ship_to_id"] for r in published.select("ship_to_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["ship_to_id"] for r in active.collect()}
    assert published.where(F.col("origin") != "P21").count() == 0


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return report.prepare(read_sources(spark, sf001), "persist")


@pytest.fixture(scope="module")
def flat(inputs):
    sections = report.flat_sections(inputs) | rankings.ranked_sections(inputs.src, inputs.base)
    sections["trend"] = trends.sales_trend(inputs.src, inputs.base, inputs.periods,
                                           inputs.customers, inputs.src.config)
    return sections


@pytest.mark.parametrize("section", sorted(set(report.SECTION_FIELDS) - {"quotes", "projects"}))
def test_section_restores_its_flat_rows(published, flat, section):
    fields = report.SECTION_FIELDS[section]
    nested = published.select(F.col("ship_to_id").alias("cust"), F.inline(section))
    rows = flat[section].select("cust", *fields)
    got = Counter(tuple(_norm(r[c]) for c in ["cust", *fields]) for r in nested.collect())
    want = Counter(tuple(_norm(r[c]) for c in ["cust", *fields]) for r in rows.collect())
    assert got == want


@pytest.mark.parametrize("section", ["quotes", "projects"])
def test_account_sections_attach_by_prefix(published, inputs, section):
    fields = report.SECTION_FIELDS[section]
    nested = published.select("ship_to_id", F.inline(section))
    rows = report.account_sections(inputs)[section]
    joined = (published.select("ship_to_id", F.left("ship_to_id", F.lit(5)).alias("cust"))
              .join(rows, "cust").select("ship_to_id", *fields))
    key = ["ship_to_id", *fields]
    assert (Counter(tuple(_norm(r[c]) for c in key) for r in nested.collect())
            == Counter(tuple(_norm(r[c]) for c in key) for r in joined.collect()))


def _nulls_first(v):
    return (v is not None, v)


def test_element_order(published):
    rows = published.select("spend", "rcat", "vendors", "category", "trend").collect()
    for r in rows:
        spend = [(e.tf, e.cat, e.cy, e.py) for e in r["spend"]]
        assert spend == sorted(spend, key=lambda t: tuple(_nulls_first(v) for v in t))
        rcat = [(e.tf, e.cat, e.cy) for e in r["rcat"]]
        assert rcat == sorted(rcat, key=lambda t: (_nulls_first(t[0]), _nulls_first(t[1]), -t[2]))
        cats = [e.key for e in r["category"]]
        if "all" in cats:
            assert cats[0] == "all"
        values = [e.value for e in r["category"] if e.key != "all"]
        assert values == sorted(values)
        trend = [(e.tf, e.cat, e.dt) for e in r["trend"]]
        assert trend == sorted(trend)


def test_empty_sections_are_empty_arrays(published):
    for name in report.SECTION_FIELDS:
        assert published.where(F.col(name).isNull()).count() == 0


def test_publish_again_replaces_in_one_step(spark, sf001, published):
    target = work_dir(spark, "customer_sales_report", jobs.dataset_id(sf001))
    before = tables.current_commit(spark, target)
    again = jobs.customer_sales_report(spark, sf001)
    after = tables.current_commit(spark, target)
    assert after.seq == before.seq + 1 and after.version != before.version
    assert again.count() == published.count()


def test_bad_calendar_stops_before_output(spark, sf0001):
    from salescope.operators.fiscal import CalendarError

    src = read_sources(spark, sf0001)
    dates = src.table("dim_fiscaldates")
    # A calendar that flags a second current as-of day (made up for this test).
    doubled = dates.withColumn(
        "daily_flag",
        F.when(F.col("date_id") == 20260616, F.lit(1)).otherwise(F.col("daily_flag")))
    with pytest.raises(CalendarError):
        report.customer_sales_report(src.with_table("dim_fiscaldates", doubled))


def test_nothing_intermediate_is_left(spark, sf0001):
    """A report run, also one that fails after storing its base, removes what only it reads."""
    def stored() -> set[str]:
        folder = work_dir(spark, "intermediate").removeprefix("file:")
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before = stored()
    jobs.customer_sales_report(spark, sf0001)
    src = read_sources(spark, sf0001)
    with pytest.raises(ZeroDivisionError), src.intermediates:
        report.customer_sales_report(src)
        assert len(stored()) > len(before)
        raise ZeroDivisionError
    assert stored() == before
