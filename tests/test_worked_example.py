"""A hand-computed example: one ship-to, three categories, nine invoice lines.

The calendar runs on calendar years (fiscal month = calendar month). The current as-of day
is Wednesday 2000-09-20, the prior one 1999-09-22 (364 days earlier). All rows are made up
for this test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.config import ReportConfig
from salescope.operators import rankings, trends
from salescope.plans import report
from salescope.sources.tables import SCHEMAS, Sources
from tests.builders import calendar_rows

# date, order, order type, category, item, qty, sales
LINES = [
    ("20000310", "O1", "NS", "AAA", "I1", 2, "100.00"),
    ("20000905", "O1", "NS", "BBB", "I2", 1, "40.00"),
    ("20000909", "O2", "CC", "AAA", "I1", 1, "60.00"),
    ("20000912", "O3", "RM", "AAA", "I1", -1, "-20.00"),
    ("20000912", "O4", "DC", "BBB", "I3", 4, "40.00"),
    ("19990201", "O5", "NS", "AAA", "I1", 3, "90.00"),
    ("19990907", "O6", "QP", "AAA", "I1", 1, "30.00"),
    ("19990505", "O7", "NS", "CCC", "I4", 1, "10.00"),
    ("19991001", "O8", "NS", "AAA", "I1", 5, "500.00"),
]
CARRIERS = {"NS": 1, "CC": 2, "QP": 3, "DC": 4, "RM": 5}
GROUPS = {"AAA": 10, "BBB": 20, "CCC": 30}


@pytest.fixture(scope="module")
def src(spark):
    ts = dt.datetime(2000, 1, 1)
    sales = [(d, 7, int(i[1:]), GROUPS[c], CARRIERS[t], 1, o, i, q, Decimal(s), ts)
             for d, o, t, c, i, q, s in LINES]
    frames = {
        "fact_sales": spark.createDataFrame(sales, SCHEMAS["fact_sales"]),
        "fact_orders": spark.createDataFrame([], SCHEMAS["fact_orders"]),
        "fact_credit": spark.createDataFrame([], SCHEMAS["fact_credit"]),
        "dim_customer": spark.createDataFrame(
            [(7, "AB123", "AB123001", "L7", " Acme & Co ", ts, None, None)], SCHEMAS["dim_customer"]),
        "customer_list": spark.createDataFrame([("L7",)], SCHEMAS["customer_list"]),
        "dim_fiscaldates": spark.createDataFrame(calendar_rows(), SCHEMAS["dim_fiscaldates"]),
        "dim_codes": spark.createDataFrame(
            [(k, "carrier", code, code) for code, k in CARRIERS.items()], SCHEMAS["dim_codes"]),
        "dim_location": spark.createDataFrame([], SCHEMAS["dim_location"]),
        "dim_productgroup": spark.createDataFrame(
            [(k, f"{c}-1", f" Group & {c} ", c, f"Cat {c}") for c, k in GROUPS.items()],
            SCHEMAS["dim_productgroup"]),
        "dim_item": spark.createDataFrame(
            [(n, f"I{n}", f"ITEM {n}") for n in range(1, 5)], SCHEMAS["dim_item"]),
        "dim_supplier": spark.createDataFrame([(1, "9", "9", "Vendor")], SCHEMAS["dim_supplier"]),
        "dim_invloc": spark.createDataFrame([(n, 1) for n in range(1, 5)], SCHEMAS["dim_invloc"]),
    }
    return Sources.from_frames(spark, frames, ReportConfig(top_n=1))


@pytest.fixture(scope="module")
def inputs(src):
    return report.prepare(src, "persist")


def _pairs(df, key="cat"):
    return {(r["tf"], r[key]): (r["cy"], r["py"]) for r in df.collect()}


def D(x):
    return Decimal(x).quantize(Decimal("0.01"))


def test_top_item_keeps_ties(src, inputs):
    rows = rankings.top_items_by_sales(src, inputs.base).where(F.col("cat") == "all").collect()
    got = sorted((r["tf"], r["item_id"], r["slscy"], r["slspy"]) for r in rows)
    assert got == [("fm", "I1", D(40), D(30)), ("fm", "I2", D(40), D(0)), ("fm", "I3", D(40), D(0)),
                   ("fy", "I1", D(140), D(120))]


def test_returns(src, inputs):
    rows = rankings.top_returns(src, inputs.base).where(F.col("cat") == "all").collect()
    assert sorted((r["tf"], r["item_id"], r["slscy"], r["slspy"]) for r in rows) == [
        ("fm", "I1", D(-20), D(0)), ("fy", "I1", D(-20), D(0))]


def test_trend(src, inputs):
    flat = trends.sales_trend(src, inputs.base, inputs.periods, inputs.customers, src.config)
    rows = flat.where(F.col("cat") == "all").collect()
    months = {r["dt"]: (r["cy"], r["py"]) for r in rows if r["tf"] == "fy"}
    assert sorted(months) == [int(f"2000{m:02d}01") for m in range(1, 10)]
    assert {k: v for k, v in months.items() if v != (D(0), D(0))} == {
        20000201: (D(0), D(90)), 20000301: (D(100), D(0)), 20000501: (D(0), D(10)),
        20000901: (D(120), D(30))}
    days = {r["dt"]: (r["cy"], r["py"]) for r in rows if r["tf"] == "fm"}
    assert len(days) == 14 and 20000909 not in days
    assert {k: v for k, v in days.items() if v != (D(0), D(0))} == {
        20000905: (D(40), D(30)), 20000912: (D(20), D(0))}


def test_report_row(src):
    rows = report.customer_sales_report(src, "persist").collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["origin"], row["customer_id"], row["ship_to_id"]) == ("P21", "AB123", "AB123001")
    assert row["cust_data"][0]["custname"] == "Acme & Co"
    assert [e["key"] for e in row["category"]] == ["all", "AAA", "BBB", "CCC"]
    assert [e["rcatdesc"] for e in row["rcat"] if e["tf"] == "fy" and e["cat"] == "all"] == [
        "Group  AAA", "Group  BBB"]
    assert row["quotes"] == [] and row["projects"] == []
