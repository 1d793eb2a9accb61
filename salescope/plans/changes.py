"""What changed between two editions of the customer sales report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.plans import refresh, report
from salescope.sources.tables import Sources


def _year_to_date(spend: Column, all_key: str) -> Column:
    """This year's total in a spend section; NULL where there is none."""
    return F.get(F.filter(spend, lambda e: (e["tf"] == "fy") & (e["cat"] == all_key)), 0)["cy"]


def changed_rows(before: DataFrame, after: DataFrame, all_key: str) -> DataFrame:
    """Ship-tos of ``after`` whose row is new or differs from ``before``.

    Returns ship_to_id, change (``added`` or ``changed``), sections (names of the sections that
    differ, in the report's order; a missing earlier row has empty ones), ytd_before, ytd_after.
    """
    names = list(report.SECTION_FIELDS)
    old = before.select("ship_to_id", F.struct("customer_id", "legacy_customer", *names).alias("old"))
    new = after.select("ship_to_id", F.struct("customer_id", "legacy_customer", *names).alias("new"))
    differing = []
    for name in names:
        empty = F.array().cast(before.schema[name].dataType)
        same = F.coalesce(F.col("old")[name], empty).eqNullSafe(F.col("new")[name])
        differing.append(F.when(~same, F.lit(name)))
    return (new.join(old, "ship_to_id", "left")
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select("ship_to_id",
                    F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                    F.array_compact(F.array(*differing)).alias("sections"),
                    _year_to_date(F.col("old.spend"), all_key).alias("ytd_before"),
                    _year_to_date(F.col("new.spend"), all_key).alias("ytd_after")))


def changes_since(src: Sources, loaded_from: str) -> DataFrame:
    """``changed_rows`` between the report without the invoice lines loaded at or after
    ``loaded_from`` and the report with them.

    A row depends only on its own ship-to's lines, so both editions are built for the ship-tos
    with new lines alone.
    """
    new_lines = refresh.lines_loaded_from(src.table("fact_sales"), loaded_from)
    lines = refresh.lines_of(src, refresh.touched_ship_tos(src, new_lines))
    earlier = lines.where(F.col("load_ts") < F.lit(loaded_from).cast("timestamp_ntz"))
    before, after = (report.customer_sales_report(src.with_table("fact_sales", edition)) for edition in (earlier, lines))
    return changed_rows(before, after, src.config.all_key)
