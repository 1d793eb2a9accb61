"""Sales analyses over all invoice history: fulfilment lag, price spread, item reach.

All of them aggregate per key with partial (map-side) aggregation before the shuffle.
The distinct-item estimate merges per-customer-key HyperLogLog sketches, so a customer key
with a huge share of the lines contributes one sketch instead of a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.tables import Sources


def _days(src: Sources, key_name: str) -> DataFrame:
    return src.small(f"calendar:dt:{key_name}", lambda: src.table("dim_fiscaldates").select(
        F.col("date_key").alias(key_name), "dt"), ("dim_fiscaldates",))


def order_fulfilment_lag(src: Sources) -> DataFrame:
    """Per invoiced order: order day, first invoice day and the days between (negative when
    invoiced before the order day). Keys that are not calendar days are ignored.

    Returns order_no, order_dt, first_invoice_dt, lag_days.
    """
    ordered = (src.table("fact_orders").select("order_date_key", "order_no")
               .join(_days(src, "order_date_key"), "order_date_key")
               .groupBy("order_no").agg(F.min("dt").alias("order_dt")))
    invoiced = (src.table("fact_sales").select("invoice_date_key", "order_no")
                .join(_days(src, "invoice_date_key"), "invoice_date_key")
                .groupBy("order_no").agg(F.min("dt").alias("first_invoice_dt")))
    return (ordered.join(invoiced, "order_no")
            .select("order_no", "order_dt", "first_invoice_dt",
                    F.datediff("first_invoice_dt", "order_dt").cast("int").alias("lag_days")))


def item_price_stats(src: Sources) -> DataFrame:
    """Unit price spread per item id (as written) over lines with a non-zero quantity.

    Returns item_id, lines, min_price, max_price, mean_price, stddev_price (sample; NULL for
    a single line).
    """
    price = F.col("extended_price").cast("double") / F.col("qty_shipped").cast("double")
    lines = (src.table("fact_sales").where(F.col("qty_shipped") != 0)
             .select("item_id", price.alias("price")))
    return lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_items_per_customer(src: Sources) -> DataFrame:
    """Estimated number of distinct item ids each ship-to ever bought (all history).

    Lines of unknown customers are left out. Returns ship_to_id, items_est.
    """
    sketches = (src.table("fact_sales").select("customer_key", "item_id")
                .groupBy("customer_key")
                .agg(F.hll_sketch_agg("item_id", HLL_LG_K).alias("sketch")))
    cust = src.table("dim_customer").select("customer_key", "ship_to_id")
    return (sketches.join(cust, "customer_key")
            .groupBy("ship_to_id")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("ship_to_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("items_est")))


# An item is a heavy hitter from this share of all invoice lines.
HEAVY_HITTER_SHARE = 0.005


def approx_heavy_hitter_items(src: Sources) -> DataFrame:
    """Items on at least half a percent of all invoice lines, with their line counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per item and task),
    which satisfies any error bound. Returns item_id, lines_est.
    """
    sales = src.table("fact_sales").select("item_id")
    total = sales.count()
    counts = sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines_est"))
    return counts.where(F.col("lines_est") >= F.lit(HEAVY_HITTER_SHARE * total))


def quote_conversion(src: Sources) -> DataFrame:
    """Per ship-to: its quotes, how many of them were invoiced, and what is still open.

    A quote is an order number on quote lines that belong to no project, over all history; it is
    invoiced once any invoice line carries its number. Repeated lines count once.
    Returns ship_to_id, quotes, invoiced, open_qty, last_open_dt.
    """
    lines = (src.table("fact_orders")
             .where((F.col("quote_flag") == "Y") & (F.col("project_quote_flag") == "0")).distinct()
             .join(_days(src, "order_date_key"), "order_date_key", "left")
             .join(src.table("dim_customer").select("customer_key", "ship_to_id"), "customer_key"))
    quotes = lines.groupBy("order_no", "ship_to_id").agg(F.sum("qty_ordered").alias("qty"), F.max("dt").alias("dt"))
    invoiced = src.table("fact_sales").select("order_no").distinct().withColumn("is_invoiced", F.lit(True))
    is_open = F.col("is_invoiced").isNull()
    return (quotes.join(invoiced, "order_no", "left").groupBy("ship_to_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("is_invoiced").alias("invoiced"),
        F.coalesce(F.sum(F.when(is_open, F.col("qty"))), F.lit(0)).cast("decimal(28,2)").alias("open_qty"),
        F.max(F.when(is_open, F.col("dt"))).alias("last_open_dt")))
