"""Input checks: foreign keys, the allow-list, duplicate customers and lines, late arrivals.

These jobs size the data problems the report works around (unknown keys, near-miss
allow-list entries, repeated lines, late loads). Each one reduces the large fact to one row
per key value before any join, so a hot key costs one row rather than a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.tables import SCHEMAS, Sources


def key_integrity(df: DataFrame, table: str, column: str, target: DataFrame,
                  target_column: str) -> DataFrame:
    """One row: rows of ``df``, rows with a NULL ``column``, rows whose key is not in target."""
    per_key = df.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    keys = target.select(F.col(target_column).alias("k")).distinct().withColumn("hit", F.lit(True))
    joined = per_key.join(keys, "k", "left")
    return joined.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("hit").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def referential_integrity_report(src: Sources) -> DataFrame:
    """Null and unmatched counts for every foreign key of the inputs.

    Returns table_name, column_name, total_rows, null_rows, unmatched_rows.
    """
    t = src.table

    def codes(code_set: str) -> DataFrame:
        return t("dim_codes").where(F.col("code_set") == code_set)

    checks = [
        ("fact_sales", "invoice_date_key", t("dim_fiscaldates"), "date_key"),
        ("fact_sales", "customer_key", t("dim_customer"), "customer_key"),
        ("fact_sales", "item_key", t("dim_item"), "item_key"),
        ("fact_sales", "product_group_key", t("dim_productgroup"), "product_group_key"),
        ("fact_sales", "carrier_key", codes("carrier"), "code_key"),
        ("fact_sales", "supplier_key", t("dim_supplier"), "supplier_key"),
        ("fact_orders", "order_date_key", t("dim_fiscaldates"), "date_key"),
        ("fact_orders", "customer_key", t("dim_customer"), "customer_key"),
        ("fact_orders", "location_key", t("dim_location"), "location_key"),
        ("fact_orders", "pid_key", codes("employee"), "code_key"),
        ("fact_credit", "ship_to_id", t("dim_customer"), "ship_to_id"),
        ("fact_credit", "terms_key", codes("terms"), "code_key"),
        ("dim_customer", "freightcode_key", codes("freight"), "code_key"),
        ("dim_customer", "location_key", t("dim_location"), "location_key"),
        ("dim_invloc", "item_key", t("dim_item"), "item_key"),
        ("dim_invloc", "supplier_key", t("dim_supplier"), "supplier_key"),
    ]
    out = None
    for table, column, target, target_column in checks:
        row = key_integrity(t(table), table, column, target, target_column)
        out = row if out is None else out.unionByName(row)
    return out


def allow_list_audit(src: Sources) -> DataFrame:
    """Each distinct allow-list value: how often it occurs and how it matches legacy numbers.

    status is ``matched`` (exact), ``near`` (equal only after trimming both sides) or
    ``unmatched``; ship_tos counts the distinct ship-tos of an exact match.
    Returns customer, entries, status, ship_tos.
    """
    entries = src.table("customer_list").groupBy("customer").agg(F.count(F.lit(1)).alias("entries"))
    cust = src.table("dim_customer").where(F.col("legacy_customer").isNotNull())
    exact = (cust.groupBy(F.col("legacy_customer").alias("customer"))
             .agg(F.countDistinct("ship_to_id").alias("exact_ship_tos")))
    trimmed = (cust.select(F.trim("legacy_customer").alias("trimmed")).distinct()
               .withColumn("near_hit", F.lit(True)))
    joined = (entries.join(exact, "customer", "left")
              .withColumn("trimmed", F.trim("customer"))
              .join(trimmed, "trimmed", "left"))
    status = (F.when(F.col("exact_ship_tos").isNotNull(), F.lit("matched"))
              .when(F.col("near_hit").isNotNull(), F.lit("near"))
              .otherwise(F.lit("unmatched")))
    return joined.select(
        "customer", "entries", status.alias("status"),
        F.coalesce("exact_ship_tos", F.lit(0)).cast("bigint").alias("ship_tos"))


def duplicate_ship_to_report(src: Sources) -> DataFrame:
    """Ship-tos held by more than one customer row, and the row every lookup uses.

    Returns ship_to_id, customer_keys (sorted), kept_key (lowest), names (distinct trimmed
    non-null names).
    """
    cust = src.table("dim_customer")
    grouped = cust.groupBy("ship_to_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("customer_key")).alias("customer_keys"),
        F.min("customer_key").alias("kept_key"),
        F.countDistinct(F.trim("ship_to_name")).alias("names"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "ship_to_id", "customer_keys", "kept_key", F.col("names").cast("bigint").alias("names"))


LINE_COLUMNS = [f.name for f in SCHEMAS["fact_sales"].fields if f.name != "load_ts"]


def sales_duplicate_lines(src: Sources) -> DataFrame:
    """Invoice lines that arrive more than once, identical apart from their load time.

    Two phases keep the shuffle small: first only a 64-bit fingerprint of each line is
    counted (partial aggregation, 16 bytes per distinct line and task), then only lines
    whose fingerprint occurs twice are grouped on their real columns, so the result is
    exact (a fingerprint collision only adds a candidate, never a wrong group). The set of
    repeated fingerprints is broadcast when it is small enough, else joined by shuffle.

    Returns the ten line columns, copies, first_load and last_load.
    """
    sales = src.table("fact_sales")
    fingerprint = F.xxhash64(*[F.col(c) for c in LINE_COLUMNS],
                             *[F.col(c).isNull() for c in LINE_COLUMNS])
    repeated = src.stored_keys(sales.select(fingerprint.alias("fp")).groupBy("fp").count()
                               .where(F.col("count") >= 2).select("fp"))
    candidates = sales.withColumn("fp", fingerprint).join(repeated, "fp", "left_semi")
    return (candidates.groupBy(*LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("load_ts").alias("first_load"),
                 F.max("load_ts").alias("last_load"))
            .where(F.col("copies") >= 2))


LATE_AFTER_DAYS = 7


def late_arrival_report(src: Sources) -> DataFrame:
    """Per fiscal month: lines, lines loaded more than a week after their invoice day, their
    sales, and the longest delay. Lines whose date key is not a calendar day are ignored.

    Returns fiscal_month, lines, late_lines, late_sales, max_delay_days.
    """
    cal = src.small("calendar:months", lambda: src.table("dim_fiscaldates").select(
        F.col("date_key").alias("invoice_date_key"), "dt", "date_fiscal_yyyymm"),
        ("dim_fiscaldates",))
    lines = (src.table("fact_sales").select("invoice_date_key", "load_ts", "extended_price")
             .join(cal, "invoice_date_key"))
    delay = F.datediff(F.to_date("load_ts"), F.col("dt"))
    late = delay > LATE_AFTER_DAYS
    return (lines.groupBy(F.col("date_fiscal_yyyymm").alias("fiscal_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("extended_price"))),
                            F.lit(0)).cast("decimal(28,4)").alias("late_sales"),
                 F.max(delay).cast("int").alias("max_delay_days")))
