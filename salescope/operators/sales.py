"""The report's base: invoice lines of the two periods, for allow-listed customers.

Every report section sums these lines its own way, so the report plan stores them once,
unsummed: summing them first would shuffle nearly every line and hardly reduce them. The invoice fact is the largest input; it is reduced as early as possible:

* a string range on ``invoice_date_key`` (the two periods' first and last key) is pushed
  into the Parquet scan, so row groups outside the periods are skipped;
* the exact period filter is a broadcast join with the tagged calendar (a few hundred rows);
* customers on the allow-list are joined next, so other customers' lines go no further;
* customers and the small product, carrier and supplier dimensions are broadcast only after
  a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.tables import Sources

BASE_KEYS = (
    "date_id", "fy", "fm", "yyyy", "mm", "customer_id", "ship_to_id", "order_nbr",
    "order_type_code", "cat", "rcat", "vendor_id", "item_id",
)


def allowed_customers(src: Sources) -> DataFrame:
    """Customer rows whose legacy number is on the allow-list (exact, case-sensitive match)."""
    allow = src.table("customer_list").select(F.col("customer").alias("legacy_customer"))
    return (src.table("dim_customer")
            .select("customer_key", "customer_id", "ship_to_id", "legacy_customer")
            .join(allow, "legacy_customer", "left_semi"))


def period_key_range(periods: DataFrame) -> tuple[str, str] | None:
    """First and last date key of the periods, for a pushed-down range filter on the fact."""
    row = periods.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def period_lines(src: Sources, periods: DataFrame, key_range: tuple[str, str] | None = None,
                 sales: DataFrame | None = None) -> DataFrame:
    """Invoice lines of the periods, tagged with their period columns (no customer filter yet)."""
    fact = sales if sales is not None else src.table("fact_sales")
    rng = key_range if key_range is not None else period_key_range(periods)
    if rng is None:
        fact = fact.where(F.lit(False))
    else:
        fact = fact.where(F.col("invoice_date_key").between(F.lit(rng[0]), F.lit(rng[1])))
    cal = src.small("periods", lambda: periods, ("dim_fiscaldates",))
    return fact.join(cal.withColumnRenamed("date_key", "invoice_date_key"), "invoice_date_key")


def base_lines(src: Sources, periods: DataFrame, key_range: tuple[str, str] | None = None,
               sales: DataFrame | None = None, columns: Iterable[str] = BASE_KEYS) -> DataFrame:
    """Period invoice lines of allow-listed customers with their descriptive columns, one row
    per line (the base table before summing; also usable on a stream of lines). Product groups,
    carriers and suppliers are joined only for ``columns`` that come from them."""
    lines = period_lines(src, periods, key_range, sales)
    customers = src.small("base:customers", lambda: allowed_customers(src).drop("legacy_customer"),
                          ("dim_customer",))
    lines = lines.join(customers, "customer_key", "inner")
    if {"cat", "rcat"} & set(columns):
        groups = src.small("base:groups", lambda: src.table("dim_productgroup").select(
            "product_group_key", "cat", F.col("product_group_id").alias("rcat")), ("dim_productgroup",))
        lines = lines.join(groups, "product_group_key", "left")
    if "order_type_code" in columns:
        carriers = src.carriers().select("carrier_key", F.col("order_type").alias("order_type_code"))
        lines = lines.join(carriers, "carrier_key", "left")
    if "vendor_id" in columns:
        suppliers = src.small("base:suppliers", lambda: src.table("dim_supplier").select(
            "supplier_key", "vendor_id"), ("dim_supplier",))
        lines = lines.join(suppliers, "supplier_key", "left")
    return lines.withColumnRenamed("order_no", "order_nbr")


def report_lines(src: Sources, periods: DataFrame, key_range: tuple[str, str] | None = None,
                 sales: DataFrame | None = None, columns: Iterable[str] = BASE_KEYS) -> DataFrame:
    """``base_lines`` with the columns of ``sales_base`` (or only those of its keys that are named),
    one row per invoice line."""
    return base_lines(src, periods, key_range, sales, columns).select(
        *columns, F.col("qty_shipped").alias("qty"), F.col("extended_price").alias("sls"))


def sales_base(src: Sources, periods: DataFrame, key_range: tuple[str, str] | None = None,
               sales: DataFrame | None = None) -> DataFrame:
    """Period invoice lines of allow-listed customers, summed by their descriptive columns.

    Returns date_id, fy, fm, yyyy, mm, customer_id, ship_to_id, order_nbr, order_type_code,
    cat, rcat, vendor_id, item_id, qty, sls. A missing product group, carrier or supplier
    gives NULL columns; a line whose customer is unknown or not allow-listed is dropped.
    """
    return base_lines(src, periods, key_range, sales).groupBy(*BASE_KEYS).agg(
        F.sum("qty_shipped").alias("qty"),
        F.sum("extended_price").alias("sls"),
    )
