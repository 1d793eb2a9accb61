"""Gap-filled daily and monthly sales trends.

Each active ship-to gets a complete grid: every current-month weekday x category (daily
trend) and every current-year fiscal month x category (monthly trend), zero-filled.

The calendar says which grid cells a day's sales count in: its own day and month, and the day
and month that last year's ones are compared with. Every invoice line meets that small table
once and all cells are summed in one aggregation. Only cells with sales are shuffled; each
customer's dense, ordered array is generated in place by looking every grid cell up in its map of
sparse cells. The grid itself is one row, which the plan computes once and every task receives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.config import DEFAULT_CONFIG, ReportConfig
from salescope.operators.timeframes import MONEY, to_money, with_subtotals
from salescope.sources.tables import Sources

TREND_CELL = T.StructType([
    T.StructField("tf", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("dt", T.IntegerType()),
    T.StructField("cy", MONEY),
    T.StructField("py", MONEY),
])


def category_axis(src: Sources, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct non-null category code, plus the ``all`` subtotal."""
    cats = src.table("dim_productgroup").where(F.col("cat").isNotNull()).select("cat")
    return cats.union(src.spark.range(1).select(F.lit(config.all_key).alias("cat"))).distinct()


def _axis(src: Sources, config: ReportConfig) -> Column:
    """The category axis as one array, computed once within the plan."""
    return category_axis(src, config).agg(F.sort_array(F.collect_list("cat"))).scalar()


def trend_days(src: Sources, periods: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current-month days on the kept weekdays: date_id, date_id_py, dt."""
    cal = src.table("dim_fiscaldates").select("date_id", "date_id_py", "dt", "week_day")
    return (periods.where(F.col("fm") == "CYFM").select("date_id")
            .join(cal, "date_id")
            .where(F.col("week_day").between(config.weekday_from, config.weekday_to))
            .select("date_id", "date_id_py", "dt"))


def trend_months(periods: DataFrame) -> DataFrame:
    """Current-year fiscal months so far: month id (year, month, '01' as an int) and mm."""
    return (periods.where(F.col("fy") == "CY")
            .select(F.concat("yyyy", "mm", F.lit("01")).cast("int").alias("date_id"), "mm")
            .distinct())


def month_spine(src: Sources, periods: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each current-year fiscal month x every category of the axis: date_id, mm, cat."""
    return trend_months(periods).select("date_id", "mm", F.explode(_axis(src, config)).alias("cat"))


def day_spine(src: Sources, periods: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each kept current-month weekday x category (hidden category excluded):
    date_id, date_id_py, dt, cat."""
    return (trend_days(src, periods, config)
            .select("date_id", "date_id_py", "dt", F.explode(_axis(src, config)).alias("cat"))
            .where(F.col("cat") != config.hidden_category))


def trend_grid(src: Sources, periods: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every grid cell in report order, as one row with one array of zero-valued elements: daily
    cells under ``fm`` (hidden category excluded) and monthly cells under ``fy``."""
    days = day_spine(src, periods, config).select(F.lit("fm").alias("tf"), "cat", F.col("date_id").alias("dt"))
    months = month_spine(src, periods, config).select(F.lit("fy").alias("tf"), "cat", F.col("date_id").alias("dt"))
    zero = F.lit(0).cast(MONEY)
    cells = F.sort_array(F.collect_list(F.struct("tf", "cat", "dt", zero.alias("cy"), zero.alias("py"))))
    return days.unionByName(months).agg(cells.cast(T.ArrayType(TREND_CELL)).alias("grid"))


def cells_of_days(src: Sources, periods: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The grid dates that each day's sales count in: date_id, tf, dt and per (``CY`` or ``PY``, the
    side of the comparison). A day has its own date and month, or those compared with it."""
    def build() -> DataFrame:
        days = trend_days(src, periods, config)
        in_months = periods.where(F.col("fm").isNotNull()).select("date_id")
        side = [days.select(F.col(day).alias("date_id"), F.lit("fm").alias("tf"), F.col("date_id").alias("dt"), F.lit(per).alias("per"))
                for day, per in (("date_id", "CY"), ("date_id_py", "PY"))]
        months = trend_months(periods).withColumnRenamed("date_id", "dt")
        monthly = periods.join(months, "mm").select("date_id", F.lit("fy").alias("tf"), "dt", F.col("fy").alias("per"))
        return reduce(DataFrame.unionByName, side).join(in_months, "date_id", "left_semi").unionByName(monthly)
    return src.small("trend:days", build, ("dim_fiscaldates",))


def trend_cells(src: Sources, base: DataFrame, periods: DataFrame,
                config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sparse trend cells: cust, tf, cat, dt, cy, py for dates of the grid with any sales, per
    category and for ``all``, rounded to cents.

    Daily cells take month-to-date sales of the day (cy) and of its comparable prior-year day
    (py); monthly cells take the fiscal month's sales of each year.
    """
    lines = base.select("ship_to_id", "cat", "date_id", "sls").join(cells_of_days(src, periods, config), "date_id")

    per_cat = lines.groupBy("ship_to_id", "tf", "dt", "cat").agg(
        *[F.sum(F.when(F.col("per") == per, F.col("sls"))).alias(per.lower()) for per in ("CY", "PY")])
    sums = with_subtotals(per_cat).groupBy("ship_to_id", "tf", "dt", "cat", "g").agg(
        *[to_money(F.coalesce(F.sum(year), F.lit(0))).alias(year) for year in ("cy", "py")])
    return (sums.where((F.col("g") == 1) | F.col("cat").isNotNull())
            .select(F.col("ship_to_id").alias("cust"), "tf",
                    F.when(F.col("g") == 1, F.lit(config.all_key)).otherwise(F.col("cat")).alias("cat"),
                    "dt", "cy", "py"))


def trend_arrays(src: Sources, base: DataFrame, periods: DataFrame, customers: DataFrame,
                 config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per active customer, its complete trend array: ship_to_id, trend.

    Only the sparse cells are shuffled (one small map per customer, keyed by grid position);
    each element of the grid is replaced by the customer's cell at its position, if there is one.
    """
    grid = trend_grid(src, periods, config)
    # A cell for each category and weekday of a month or month of a year. Cells outside the grid
    # (the hidden category's days) find no position.
    positions = src.small("trend:positions", lambda: grid.select(F.posexplode("grid").alias("k", "cell")).select(
        "k", "cell.tf", "cell.cat", "cell.dt"), ("dim_productgroup", "dim_fiscaldates"))
    maps = (trend_cells(src, base, periods, config).join(positions, ["tf", "cat", "dt"])
            .groupBy(F.col("cust").alias("ship_to_id"))
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "k", F.struct("tf", "cat", "dt", "cy", "py").alias("v")))).alias("cells")))
    filled = F.transform("grid", lambda zero, k: F.coalesce(F.element_at("cells", k), zero))
    return (customers.select("ship_to_id").join(maps, "ship_to_id", "left")
            .withColumn("grid", grid.scalar()).select("ship_to_id", filled.alias("trend")))


def sales_trend(src: Sources, base: DataFrame, periods: DataFrame, customers: DataFrame,
                config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every grid cell of every active customer: cust, tf, cat, dt, cy, py (zero-filled)."""
    arrays = trend_arrays(src, base, periods, customers, config)
    return arrays.select(F.col("ship_to_id").alias("cust"), F.inline("trend"))


def daily_trend(src: Sources, base: DataFrame, periods: DataFrame, customers: DataFrame,
                config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer, kept current-month weekday and category: that day's sales and its
    comparable prior-year day's. Returns cust, date_id, cat, cy, py."""
    flat = sales_trend(src, base, periods, customers, config)
    return flat.where(F.col("tf") == "fm").select("cust", F.col("dt").alias("date_id"), "cat", "cy", "py")


def monthly_trend(src: Sources, base: DataFrame, periods: DataFrame, customers: DataFrame,
                  config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer, current-year fiscal month and category: the month's sales this year and
    in the same fiscal month last year. Returns cust, date_id, cat, cy, py."""
    flat = sales_trend(src, base, periods, customers, config)
    return flat.where(F.col("tf") == "fy").select("cust", F.col("dt").alias("date_id"), "cat", "cy", "py")
