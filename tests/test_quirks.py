"""Edge cases of the report semantics, each on a few rows built here (all made up)."""

from decimal import Decimal

from pyspark.sql import functions as F

from salescope.config import ReportConfig
from salescope.operators import customers, rankings
from salescope.plans import report
from tests.builders import TS, make_sources, sale


def D(x):
    return Decimal(x).quantize(Decimal("0.01"))


def test_each_timeframe_keeps_its_own_prior_year(spark):
    src = make_sources(spark, [
        sale("20000905", 7, "O1", "NS", 10, "I1", 1, "50.00"),
        sale("19990210", 7, "O2", "NS", 10, "I1", 1, "70.00"),
        sale("19990906", 7, "O3", "NS", 10, "I1", 1, "20.00"),
    ])
    inp = report.prepare(src, "none")
    rows = rankings.top_vendors(src, inp.base).where(F.col("cat") == "all").collect()
    assert {(r["tf"], r["slspy"]) for r in rows} == {("fy", D(90)), ("fm", D(20))}


def test_rounded_totals_tie(spark):
    src = make_sources(spark, [
        sale("20000105", 7, "O1", "NS", 10, "I1", 1, "1.0040"),
        sale("20000105", 7, "O2", "NS", 10, "I2", 1, "1.0010"),
        sale("20000105", 7, "O3", "NS", 10, "I3", 1, "0.5000"),
    ], config=ReportConfig(top_n=1))
    inp = report.prepare(src, "none")
    rows = rankings.top_items_by_sales(src, inp.base).where(
        (F.col("cat") == "all") & (F.col("tf") == "fy")).collect()
    assert sorted((r["item_id"], r["slscy"]) for r in rows) == [("I1", D(1)), ("I2", D(1))]


def test_item_in_two_categories_has_one_summed_all_row(spark):
    src = make_sources(spark, [
        sale("20000105", 7, "O1", "NS", 10, "I1", 1, "30.00"),
        sale("20000106", 7, "O2", "NS", 20, "I1", 2, "12.00"),
    ])
    inp = report.prepare(src, "none")
    rows = rankings.top_items_by_sales(src, inp.base).where(F.col("tf") == "fy").collect()
    got = sorted((r["cat"], r["slscy"], r["qtycy"]) for r in rows)
    assert got == [("AAA", D(30), 1), ("BBB", D(12), 2), ("all", D(42), 3)]


def test_duplicate_ship_to_and_item_at_two_locations(spark):
    custs = [(7, "AB123", "AB123001", "L7", "Acme", TS, None, None),
             (8, "AB123", "AB123001", "L8", "Acme again", TS, None, None)]
    src = make_sources(spark, [
        sale("20000105", 7, "O1", "NS", 10, "I1", 1, "30.00"),
        sale("20000106", 8, "O2", "NS", 10, "I1", 1, "5.00"),
    ], customers=custs, invloc=[(1, 2), (1, 1), (1, 1)])
    rows = report.customer_sales_report(src, "none").collect()
    assert len(rows) == 1 and rows[0]["legacy_customer"] == "L7"
    items = [e for e in rows[0]["item_sls"] if e["tf"] == "fy" and e["cat"] == "all"]
    assert [(e["item"], e["vendor"], e["slscy"]) for e in items] == [("I1", "Vendor One", D(35))]


def test_two_credit_facts_give_two_header_elements(spark):
    credit = [("AB123001", 21, 1, Decimal("5.00"), Decimal("100.00")),
              ("AB123001", None, 2, None, Decimal("200.00"))]
    src = make_sources(spark, [sale("20000105", 7, "O1", "NS", 10, "I1", 1, "30.00")], credit=credit)
    inp = report.prepare(src, "none")
    rows = customers.customer_header(src, inp.customers).collect()
    assert sorted((r["credit"], r["creditterms"], r["pastdue"]) for r in rows) == [
        (D(100), "Net 30", D(5)), (D(200), None, None)]


def test_projects_attach_by_account_prefix(spark):
    custs = [(7, "AB123", "AB123", "L7", "Head office", TS, None, 1),
             (8, "AB123", "AB123001", "L8", "Branch", TS, None, 2)]
    orders = [
        ("20000105", 7, "AB123", 2, 101, "P1", Decimal("3.00"), "N", "1", TS),
        ("20000106", 8, "AB123", 2, 101, "P2", Decimal("4.00"), "N", "1", TS),
    ]
    src = make_sources(spark, [sale("20000105", 7, "O1", "NS", 10, "I1", 1, "1.00"),
                               sale("20000105", 8, "O2", "NS", 10, "I1", 1, "1.00")],
                       customers=custs, orders=orders)
    rows = {r["ship_to_id"]: r for r in report.customer_sales_report(src, "none").collect()}
    head = sorted((e["ordernbr"], e["city"]) for e in rows["AB123"]["projects"] if e["tf"] == "fy")
    branch = sorted((e["ordernbr"], e["city"]) for e in rows["AB123001"]["projects"] if e["tf"] == "fy")
    # Both ship-tos get the account's lines (order location); the history of the 5-character
    # ship-to (customer location) reaches both of them too, that of the 8-character one none.
    assert branch == head
    assert ("P1", "Town") in head and ("P2", "Town") not in head


def test_result_does_not_depend_on_partitioning(spark):
    lines = [sale(f"2000{m:02d}{d:02d}", 7, f"O{m}{d}", "NS", 10 if d % 2 else 20, f"I{1 + d % 4}",
                  1, f"{m * d}.25") for m in (1, 5, 9) for d in (1, 4, 5, 12, 13)]
    a = make_sources(spark, lines)
    b = make_sources(spark, list(reversed(lines)))
    b.frames["fact_sales"] = b.frames["fact_sales"].repartition(7)
    ra = report.customer_sales_report(a, "none").collect()
    rb = report.customer_sales_report(b, "none").collect()
    assert [r.asDict(recursive=True) for r in ra] == [r.asDict(recursive=True) for r in rb]


def test_calendar_check_on_an_ambiguous_calendar(spark):
    import pytest

    from salescope.operators import fiscal
    from salescope.sources.tables import SCHEMAS
    from tests.builders import calendar_rows

    # A second day flagged as the current as-of day (made up for this test).
    rows = [r[:7] + ((1,) if r[0] == "20000919" else (r[7],)) + r[8:] for r in calendar_rows()]
    dates = spark.createDataFrame(rows, SCHEMAS["dim_fiscaldates"])
    check = fiscal.calendar_validation(dates).collect()
    assert [tuple(r) for r in check] == [(2, 1, None, 19990922, False)]
    with pytest.raises(fiscal.CalendarError):
        fiscal.require_cutoffs(dates)
