"""Ties the sales shown in the report back to the invoice lines they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.fiscal import fiscal_periods
from salescope.operators.sales import allowed_customers, period_lines
from salescope.operators.timeframes import with_timeframes
from salescope.sources.tables import Sources

TOTAL = "decimal(28,2)"


class ReconciliationError(ValueError):
    """Reported sales differ from the invoice lines."""


def invoiced_sales(src: Sources) -> DataFrame:
    """Unrounded sales per ship-to, tf and per, for allow-listed customers. Lines are summed per
    customer key before customers are joined, so a hot customer joins as a few rows."""
    lines = period_lines(src, fiscal_periods(src.table("dim_fiscaldates")))
    per_key = (with_timeframes(lines.select("customer_key", "fy", "fm", "extended_price"))
               .groupBy("customer_key", "tf", "per").agg(F.sum("extended_price").alias("amount")))
    return (per_key.join(allowed_customers(src), "customer_key")
            .groupBy("ship_to_id", "tf", "per").agg(F.sum("amount").cast("decimal(28,4)").alias("invoiced")))


def _total(section: str, amount: str, keep) -> Column:
    """The sum of one amount over the elements of a section that ``keep`` selects."""
    return F.aggregate(F.filter(section, keep), F.lit(0).cast(TOTAL),
                       lambda total, e: (total + F.coalesce(e[amount], F.lit(0))).cast(TOTAL))


def reported_sales(report: DataFrame, all_key: str) -> DataFrame:
    """What each report row shows per tf and per: the spend total, its categories' sum and the
    trend's sum."""
    def figures(tf: str, per: str, amount: str) -> Column:
        def overall(e: Column) -> Column:
            return (e["tf"] == tf) & (e["cat"] == all_key)

        def category(e: Column) -> Column:
            return (e["tf"] == tf) & (e["cat"] != all_key)
        return F.struct(F.lit(tf).alias("tf"), F.lit(per).alias("per"),
                        _total("spend", amount, overall).cast("decimal(18,2)").alias("spend"),
                        _total("spend", amount, category).alias("categories"),
                        _total("trend", amount, overall).alias("trend"))
    return report.select("ship_to_id", F.inline(F.array(
        *[figures(tf, per, per.lower()) for tf in ("fy", "fm") for per in ("CY", "PY")])))


def reconcile(src: Sources, report: DataFrame) -> DataFrame:
    """One row per report row, tf (``fy``, ``fm``) and per (``CY``, ``PY``): the invoiced sales,
    the report's figures, and whether its spend total ties to the invoices, rounded to cents.

    Returns ship_to_id, tf, per, invoiced, spend, categories, trend, ties.
    """
    rows = reported_sales(report, src.config.all_key).join(invoiced_sales(src), ["ship_to_id", "tf", "per"], "left")
    invoiced = F.coalesce("invoiced", F.lit(0).cast("decimal(28,4)"))
    return rows.select("ship_to_id", "tf", "per", invoiced.alias("invoiced"), "spend", "categories", "trend",
                       (F.col("spend") == F.round(invoiced, 2)).alias("ties"))


def require_ties(rows: DataFrame) -> None:
    """Raise ``ReconciliationError`` when a row of ``reconcile`` does not tie."""
    broken = rows.where(~F.col("ties"))
    if first := broken.first():
        raise ReconciliationError(f"{broken.count()} reported figures differ from the invoices, such as {first}")
