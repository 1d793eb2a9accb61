"""Small input tables built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salescope.config import ReportConfig
from salescope.sources.tables import SCHEMAS, Sources

CY_ASOF, PY_ASOF = dt.date(2000, 9, 20), dt.date(1999, 9, 22)
TS = dt.datetime(2000, 1, 1)


def calendar_rows():
    """Calendar years 1999 and 2000 as prior and current fiscal year (fiscal month =
    calendar month), as-of days 2000-09-20 and 1999-09-22, comparable day 364 days back."""
    rows = []
    day = dt.date(1999, 1, 1)
    while day <= dt.date(2000, 12, 31):
        key = day.strftime("%Y%m%d")
        ytd = 1 if day.year == 2000 else -1
        mtd = ytd if day.month == 9 else 0
        daily = 1 if day == CY_ASOF else (-1 if day == PY_ASOF else 0)
        py = day - dt.timedelta(days=364)
        rows.append((key, int(key), day, str(day.year), f"{day.year}{day.month:02d}", ytd, mtd,
                     daily, int(py.strftime("%Y%m%d")), day.isoweekday() % 7 + 1))
        day += dt.timedelta(days=1)
    return rows


CARRIERS = {"NS": 1, "CC": 2, "QP": 3, "DC": 4, "RM": 5}


def sale(date: str, customer_key: int, order: str, order_type: str | None, group_key: int | None,
         item: str, qty: int, amount: str, supplier_key: int | None = 1):
    carrier = CARRIERS.get(order_type) if order_type else None
    item_key = int(item[1:]) if item[1:].isdigit() else None
    return (date, customer_key, item_key, group_key, carrier, supplier_key, order, item, qty,
            Decimal(amount), TS)


def make_sources(spark, sales, customers=None, groups=None, items=None, invloc=None,
                 suppliers=None, credit=None, orders=None, locations=None, allow=None,
                 config: ReportConfig | None = None) -> Sources:
    customers = customers or [(7, "AB123", "AB123001", "L7", "Acme", TS, None, None)]
    groups = groups or [(10, "AAA-1", "Group A", "AAA", "Cat A"), (20, "BBB-1", "Group B", "BBB", "Cat B")]
    items = items or [(n, f"I{n}", f"ITEM {n}") for n in range(1, 6)]
    suppliers = suppliers or [(1, "9", "9", "Vendor One"), (2, "8", "8", "Vendor Two")]
    invloc = invloc or [(n, 1) for n in range(1, 6)]
    allow = allow or [(c[3],) for c in customers if c[3]]
    codes = [(k, "carrier", code, code) for code, k in CARRIERS.items()]
    codes += [(101, "employee", "E1", "Emp One"), (21, "terms", "N30", "Net 30")]
    frames = {
        "fact_sales": spark.createDataFrame(sales, SCHEMAS["fact_sales"]),
        "fact_orders": spark.createDataFrame(orders or [], SCHEMAS["fact_orders"]),
        "fact_credit": spark.createDataFrame(credit or [], SCHEMAS["fact_credit"]),
        "dim_customer": spark.createDataFrame(customers, SCHEMAS["dim_customer"]),
        "customer_list": spark.createDataFrame(allow, SCHEMAS["customer_list"]),
        "dim_fiscaldates": spark.createDataFrame(calendar_rows(), SCHEMAS["dim_fiscaldates"]),
        "dim_codes": spark.createDataFrame(codes, SCHEMAS["dim_codes"]),
        "dim_location": spark.createDataFrame(locations or [(1, "Town", "ST"), (2, "City", "CT")],
                                              SCHEMAS["dim_location"]),
        "dim_productgroup": spark.createDataFrame(groups, SCHEMAS["dim_productgroup"]),
        "dim_item": spark.createDataFrame(items, SCHEMAS["dim_item"]),
        "dim_supplier": spark.createDataFrame(suppliers, SCHEMAS["dim_supplier"]),
        "dim_invloc": spark.createDataFrame(invloc, SCHEMAS["dim_invloc"]),
    }
    return Sources.from_frames(spark, frames, config or ReportConfig())
