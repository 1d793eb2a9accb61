"""Purchases beyond the report's own sections: which invoice lines it covers, what customers no
longer buy, and month-end figures as they stood.

Invoice lines are first summed by customer key and the few other columns that matter, so a
customer with a large share of the lines meets the customer table as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.sales import allowed_customers, base_lines
from salescope.sources.tables import Sources

TOTAL = "decimal(28,4)"


def sales_coverage(src: Sources, periods: DataFrame) -> DataFrame:
    """Every invoice line, under the first outcome that applies: its day is not in the calendar
    (``no_day``) or not in the report's periods (``other_period``), its customer is unknown
    (``no_customer``) or not on the allow-list (``not_listed``), or the report counts it (``reported``).

    Returns ship_to_id (NULL for unknown customers), outcome, lines, sales.
    """
    calendar = src.small("coverage:days", lambda: src.table("dim_fiscaldates").join(
        periods.select("date_key", F.lit(True).alias("in_period")), "date_key", "left").select(
        F.col("date_key").alias("invoice_date_key"), F.coalesce("in_period", F.lit(False)).alias("in_period")), ("dim_fiscaldates",))
    sums = (src.table("fact_sales").select("invoice_date_key", "customer_key", "extended_price")
            .join(calendar, "invoice_date_key", "left").groupBy("customer_key", "in_period")
            .agg(F.count("*").alias("lines"), F.sum("extended_price").alias("sales")))
    listed = allowed_customers(src).select("customer_key", F.lit(True).alias("listed"))
    customers = src.table("dim_customer").select("customer_key", "ship_to_id", F.lit(True).alias("known")).join(
        listed, "customer_key", "left")
    outcome = (F.when(F.col("in_period").isNull(), "no_day").when(~F.col("in_period"), "other_period")
               .when(F.col("known").isNull(), "no_customer").when(F.col("listed").isNull(), "not_listed").otherwise("reported"))
    return sums.join(customers, "customer_key", "left").groupBy("ship_to_id", outcome.alias("outcome")).agg(
        F.sum("lines").alias("lines"), F.sum("sales").cast(TOTAL).alias("sales"))


def lapsed_purchases(src: Sources, periods: DataFrame) -> DataFrame:
    """Items that a ship-to ordered in last year's period but not in this year's.

    ``buying`` tells whether it ordered anything this year, ``switched`` whether that includes
    something from a product group under which it bought the item last year.
    Returns ship_to_id, item_id, last_bought, qty_py, sales_py, buying, switched.
    """
    lines = base_lines(src, periods, columns=("order_type_code",)).where(
        F.col("order_type_code").isin(*src.config.order_types))
    last_year = F.col("fy") == "PY"
    # From here on a ship-to has one row for each item and group at most, however many its lines.
    bought = lines.groupBy("ship_to_id", "item_id", "product_group_key").agg(
        F.count(F.when(~last_year, 1)).alias("cy"), F.count(F.when(last_year, 1)).alias("py"),
        F.max(F.when(last_year, F.col("date_id"))).alias("date_id"),
        F.sum(F.when(last_year, F.col("qty_shipped"))).alias("qty"),
        F.sum(F.when(last_year, F.col("extended_price"))).alias("sales"))
    this_year = F.sum("cy").over(Window.partitionBy("ship_to_id", "product_group_key"))
    in_group = F.col("product_group_key").isNotNull() & (F.col("py") > 0) & (this_year > 0)
    items = bought.withColumn("in_group", in_group).groupBy("ship_to_id", "item_id").agg(
        F.sum("cy").alias("cy"), F.sum("py").alias("py"), F.max("date_id").alias("date_id"), F.sum("qty").alias("qty_py"),
        F.sum("sales").cast(TOTAL).alias("sales_py"), F.max("in_group").alias("switched"))
    items = items.withColumn("buying", F.sum("cy").over(Window.partitionBy("ship_to_id")) > 0)
    days = src.small("calendar:ids", lambda: src.table("dim_fiscaldates").select(
        "date_id", F.col("dt").alias("last_bought")), ("dim_fiscaldates",))
    return items.where("cy = 0 AND py > 0").join(days, "date_id").select(
        "ship_to_id", "item_id", "last_bought", "qty_py", "sales_py", "buying", "switched")


#: Lines that load later than this after a month's last day came too late for its close.
CLOSING_DAYS = 7


def month_end_history(src: Sources, asof: int) -> DataFrame:
    """Each ship-to's sales at the end of every fiscal month that closed before the as-of day: the
    month's and the year's so far, each with last year's, and the year's as it was known at the close.

    Returns ship_to_id, fiscal_month, mtd, mtd_py, ytd, ytd_py, ytd_at_close.
    """
    year, month = F.col("date_fiscal_yyyy").cast("int"), F.right("date_fiscal_yyyymm", F.lit(2)).cast("int")
    dates = src.table("dim_fiscaldates")
    months = dates.groupBy(year.alias("year"), month.alias("month"), F.col("date_fiscal_yyyymm").alias("fiscal_month")).agg(
        F.max("dt").alias("last_day"), F.max("date_id").alias("last_id"))
    closes = months.groupBy("year").agg(F.sort_array(F.collect_list(F.struct("month", "last_day"))).alias("closes"))
    days = src.small("history:days", lambda: dates.select(F.col("date_key").alias("invoice_date_key"), year.alias("year"), month.alias("month"))
                     .join(closes, "year"), ("dim_fiscaldates",))
    # The first month of the year, from the line's own on, whose close already had the line.
    in_time = F.filter("closes", lambda close: (close["month"] >= F.col("month")) & (
        F.datediff(F.to_date("load_ts"), close["last_day"]) <= CLOSING_DAYS))
    lines = src.table("fact_sales").join(days, "invoice_date_key").select(
        "customer_key", "year", "month", F.get(in_time, 0)["month"].alias("known"), "extended_price")
    sums = (lines.groupBy("customer_key", "year", "month", "known").agg(F.sum("extended_price").alias("sales"))
            .join(allowed_customers(src), "customer_key")
            .groupBy("ship_to_id", "year", "month", "known").agg(F.sum("sales").alias("sales")))

    # A month's sales count at every later close of its year and, as last year's, of the next year.
    counted = sums.select("ship_to_id", "month", "known", "sales", F.col("year").alias("sold"),
                          F.explode(F.array("year", F.col("year") + 1)).alias("at_year"))
    closed = months.where(F.col("last_id") < asof).select(F.col("year").alias("at_year"), F.col("month").alias("at_month"), "fiscal_month")
    same, own = F.col("sold") == F.col("at_year"), F.col("month") == F.col("at_month")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("sales"))), F.lit(0)).cast(TOTAL)

    return (counted.join(F.broadcast(closed), "at_year").where("month <= at_month")  # a few months a year
            .groupBy("ship_to_id", "fiscal_month").agg(
                total(same & own).alias("mtd"), total(~same & own).alias("mtd_py"), total(same).alias("ytd"),
                total(~same).alias("ytd_py"), total(same & (F.col("known") <= F.col("at_month"))).alias("ytd_at_close")))
