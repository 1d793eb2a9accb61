"""Hand-worked sections: the base sum, the quantity order, the latest project day, the options.

All rows are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import  rankings, sales
from salescope.operators.fiscal import CalendarError, fiscal_periods
from salescope.plans import jobs, report, tables
from salescope.plans.runtime import work_dir
from salescope.sources.tables import SCHEMAS
from tests.builders import TS, calendar_rows, make_sources, sale


def test_base_sums_lines_equal_in_all_thirteen_columns(spark):
    line = ("20000905", 7, "O1", "NS", 10, "I1")
    lines = [sale(*line, 2, "10.1234"), sale(*line, 3, "0.0001"), sale(*line, -1, "-4.0000")]
    lines += [sale("20000906", *line[1:], 1, "1"), sale("19990905", *line[1:], 1, "2"),
              sale(*line[:2], "O2", *line[3:], 1, "3"), sale(*line[:3], "CC", *line[4:], 1, "4"), sale(*line[:3], None, *line[4:], 1, "5"),
              sale(*line[:4], 20, "I1", 1, "6"), sale(*line[:4], None, "I1", 1, "7"), sale(*line[:5], "I2", 1, "8"),
              sale(*line, 1, "9", supplier_key=2), sale(*line, 1, "10", supplier_key=None),
              sale("20001005", *line[1:], 1, "99"), sale("bad", *line[1:], 1, "99"), sale(line[0], 8, *line[2:], 1, "99"),
              sale(line[0], 9, *line[2:], 1, "11")]
    customers = [(7, "AB123", "AB123001", "L7", "Acme", TS, None, None), (8, "AB123", "AB123002", "l7", "Unlisted", TS, None, None),
                 (9, "AB123", "AB123003", "L7", "Second", TS, None, None)]
    src = make_sources(spark, lines, customers=customers, allow=[("L7",), ("L7",)])
    rows = sales.sales_base(src, fiscal_periods(src.table("dim_fiscaldates"))).collect()
    first = (20000905, "CY", "CYFM", "2000", "09", "AB123", "AB123001", "O1", "NS", "AAA", "AAA-1", "9", "I1")

    def other(at, *values):
        return first[:at] + values + first[at + len(values):]

    expected = {first: (4, "6.1235"), other(0, 20000906): (1, "1"), other(0, 19990905, "PY", "PYFM", "1999"): (1, "2"),
                other(7, "O2"): (1, "3"), other(8, "CC"): (1, "4"), other(8, None): (1, "5"), other(9, "BBB", "BBB-1"): (1, "6"),
                other(9, None, None): (1, "7"), other(12, "I2"): (1, "8"), other(11, "8"): (1, "9"), other(11, None): (1, "10"),
                other(6, "AB123003"): (1, "11")}
    assert {tuple(row)[:13]: (row.qty, row.sls) for row in rows} == {key: (qty, Decimal(sls)) for key, (qty, sls) in expected.items()}
    assert len(rows) == len(expected)


def test_items_by_quantity_ignore_sales(spark):
    lines = [sale("20000905", 7, "O1", "NS", 10, "I1", 5, "1"), sale("20000905", 7, "O1", "NS", 10, "I2", 1, "900"),
             sale("20000906", 7, "O2", "NS", 10, "I2", 3, "900"), sale("20000905", 7, "O1", "NS", 20, "I3", 4, "2"),
             sale("20000905", 7, "O3", "RM", 10, "I4", -2, "-5"), sale("19990905", 7, "O4", "NS", 10, "I1", 50, "3")]
    src = make_sources(spark, lines)
    rows = rankings.top_items_by_quantity(src, report.prepare(src, "none").base).where("tf = 'fy'").collect()
    ranks = {(row.cat, row.r): {other.item_id for other in rows if (other.cat, other.r) == (row.cat, row.r)} for row in rows}
    assert ranks == {("all", 1): {"I1"}, ("all", 2): {"I2", "I3"}, ("all", 4): {"I4"},
                     ("AAA", 1): {"I1"}, ("AAA", 2): {"I2"}, ("AAA", 3): {"I4"}, ("BBB", 1): {"I3"}}
    assert {row.qtypy for row in rows if row.item_id == "I1"} == {50}


def test_ambiguous_calendar_is_reported_and_stops(spark, tmp_path):
    rows = [(*row[:7], 1 if row[0] == "20000919" else row[7], *row[8:]) for row in calendar_rows()]
    spark.createDataFrame(rows, SCHEMAS["dim_fiscaldates"]).write.parquet(f"{tmp_path}/dim_fiscaldates.parquet")
    with pytest.raises(CalendarError, match="2 current and 1 prior"):
        jobs.calendar_validation(spark, str(tmp_path))
    row, = tables.read_current(spark, work_dir(spark, "calendar_validation", jobs.dataset_id(str(tmp_path)))).collect()
    assert tuple(row) == (2, 1, None, 19990922, False)
