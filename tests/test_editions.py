"""Comparing report editions, tying the report to its invoices, and spend across origins."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import changes, reconciliation, report
from tests.builders import make_sources, sale

CUSTOMERS = [(7, "AB123", "AB123001", "L7", "Acme", None, None, None),
             (8, "AB124", "AB124001", "L8", "Bolt", None, None, None),
             (9, "AB125", "AB125001", "L9", "Cord", None, None, None)]
LATER = "2000-06-01 00:00:00"


@pytest.fixture(scope="module")
def src(spark):
    """Customer 7 buys more later, 8 buys nothing later, 9 appears later (made-up lines)."""
    old = [sale("20000905", 7, "O1", "NS", 10, "I1", 1, "10.005"), sale("20000905", 8, "O2", "NS", 10, "I1", 1, "20.00")]
    new = [sale("20000906", 7, "O3", "NS", None, "I2", 1, "5.00"), sale("19990906", 9, "O4", "NS", 20, "I1", 2, "7.00")]
    sources = make_sources(spark, old + new, customers=CUSTOMERS)
    late = F.col("order_no").isin("O3", "O4")
    lines = sources.table("fact_sales").withColumn(
        "load_ts", F.when(late, F.lit(LATER).cast("timestamp_ntz")).otherwise(F.col("load_ts")))
    return sources.with_table("fact_sales", lines)


def test_changed_and_added_ship_tos(src):
    rows = {r.ship_to_id: r for r in changes.changes_since(src, LATER).collect()}
    assert set(rows) == {"AB123001", "AB125001"}
    grown, added = rows["AB123001"], rows["AB125001"]
    assert (grown.change, grown.ytd_before, grown.ytd_after) == ("changed", Decimal("10.01"), Decimal("15.01"))
    assert {"spend", "orders", "trend"} <= set(grown.sections) and "quotes" not in grown.sections
    assert grown.sections == [name for name in report.SECTION_FIELDS if name in grown.sections]
    assert (added.change, added.ytd_before, added.ytd_after) == ("added", None, Decimal("0.00"))


def test_no_new_lines_change_nothing(src):
    assert changes.changes_since(src, "2001-01-01 00:00:00").count() == 0


def test_report_ties_to_invoices(src):
    rows = reconciliation.reconcile(src, report.customer_sales_report(src))
    assert rows.count() == 3 * 4 and rows.where("NOT ties").count() == 0
    row = rows.where("ship_to_id = 'AB123001' AND tf = 'fy' AND per = 'CY'").first()
    assert (row.invoiced, row.spend, row.categories) == (Decimal("15.0050"), Decimal("15.01"), Decimal("10.01"))
    reconciliation.require_ties(rows)


def test_a_figure_that_does_not_tie_raises(src):
    published = report.customer_sales_report(src)
    fewer = src.with_table("fact_sales", src.table("fact_sales").where("order_no <> 'O2'"))
    with pytest.raises(reconciliation.ReconciliationError):
        reconciliation.require_ties(reconciliation.reconcile(fewer, published))
