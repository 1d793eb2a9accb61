"""The whole daily run: take in lines, set bad ones aside, build, check and publish the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.fiscal import require_cutoffs
from salescope.plans import publish, reconciliation, report, tables
from salescope.sources import landing
from salescope.sources.tables import Sources

TOTAL = "decimal(28,4)"


def _written(name: str, rows: DataFrame, amount: str) -> DataFrame:
    """A table's line in the log: how many rows it has and what an amount adds up to."""
    return rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                    F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL).alias("total"))


def _year_to_date(name: str, rows: DataFrame, all_key: str) -> DataFrame:
    shown = F.filter("spend", lambda e: (e["tf"] == "fy") & (e["cat"] == all_key))
    sales = F.aggregate(shown, F.lit(0).cast(TOTAL), lambda total, e: (total + F.coalesce(e["cy"], F.lit(0))).cast(TOTAL))
    return _written(name, rows.select(sales.alias("sales")), "sales")


def run(src: Sources, external: DataFrame, renames: dict[str, str], root: str) -> DataFrame:
    """Split both facts into clean and rejected lines, build the report from the clean ones, tie it to
    them, and publish it with the rows of the second origin.

    All six tables are published at ``root`` in one step at the end. A calendar that is not valid
    (``CalendarError``) or a figure that does not tie (``ReconciliationError``) stops the run before
    that, and what was published stays. Returns the log: table_name, row_count, total.
    """
    require_cutoffs(src.table("dim_fiscaldates"))
    with src.intermediates:
        frames, clean = {}, src
        for name, table in (("sales", "fact_sales"), ("orders", "fact_orders")):
            lines = src.intermediates.store(landing.classify(src, src.table(table), table))
            frames[f"clean_{name}"] = lines.where(F.col(landing.REASON).isNull()).drop(landing.REASON)
            frames[f"rejected_{name}"] = lines.where(F.col(landing.REASON).isNotNull())
            clean = clean.with_table(table, frames[f"clean_{name}"])
        rows = src.intermediates.store(report.customer_sales_report(clean))
        reconciliation.require_ties(src.intermediates.store(reconciliation.reconcile(clean, rows)))
        frames |= {"report": rows, "consolidated": publish.consolidate_reports(rows, external, renames=renames)}
        written = tables.publish_together(frames, root)
    log = [_written(name, written[name], "extended_price" if name.endswith("sales") else "qty_ordered")
           for name in frames if name not in ("report", "consolidated")]
    log += [_year_to_date(name, written[name], src.config.all_key) for name in ("report", "consolidated")]
    return reduce(DataFrame.unionByName, log)
