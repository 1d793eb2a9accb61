"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler calls. Each reads its inputs from ``root`` (one
Parquet file per table), runs the operators and returns the result DataFrame; jobs that
publish tables also write them under the session's work folder (see ``runtime``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import customers as cust_ops
from salescope.operators import (fiscal, history, insights, kpis, options, quality, quotes, rankings,
                                 sales, trends)
from salescope.plans import changes, daily, publish, reconciliation, report, tables
from salescope.plans.runtime import work_dir
from salescope.sources import landing
from salescope.sources.tables import SCHEMAS, Sources, read_sources, table_path

#: Key columns of the base table that the trends and every ranked list read.
TREND_COLUMNS = ("ship_to_id", "cat", "date_id")
RANKED_COLUMNS = ("ship_to_id", "fy", "fm", "cat")


def _inputs(spark: SparkSession, root: str, *columns: str) -> report.ReportInputs:
    """The lazy inputs of a single section, which reads these key columns of the base."""
    return report.prepare(read_sources(spark, root), "none", columns)


def published(spark: SparkSession, root: str, name: str, rows: DataFrame, meta: dict | None = None) -> DataFrame:
    """Publish a job's result as the new version of its table and return that."""
    target = work_dir(spark, name, dataset_id(root))
    tables.publish(rows, target, meta)
    return tables.read_current(spark, target)


# -- calendar -------------------------------------------------------------------------------


def calendar_validation(spark: SparkSession, root: str) -> DataFrame:
    """Publish the calendar check row and return it. Raises ``CalendarError``, after publishing, when
    the calendar is not usable, so that a scheduler stops before the report jobs."""
    src = read_sources(spark, root)
    result = published(spark, root, "calendar_validation", fiscal.calendar_validation(src.table("dim_fiscaldates")))
    fiscal.require_valid(result.first())
    return result


def fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return fiscal.fiscal_periods(src.table("dim_fiscaldates"))


# -- base and customers ---------------------------------------------------------------------


def sales_base(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    periods = fiscal.fiscal_periods(src.table("dim_fiscaldates"))
    return sales.sales_base(src, periods)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root, "ship_to_id").customers


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return cust_ops.customer_profile(read_sources(spark, root))


def credit_status(spark: SparkSession, root: str) -> DataFrame:
    return cust_ops.credit_status(read_sources(spark, root))


def last_purchase(spark: SparkSession, root: str) -> DataFrame:
    return cust_ops.last_purchase(read_sources(spark, root))


def customer_header(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id")
    return cust_ops.customer_header(inp.src, inp.customers)


# -- KPIs and ranked lists ------------------------------------------------------------------


def spend_kpi(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id", "fy", "fm", "cat")
    return kpis.spend_kpi(inp.base, inp.src.config)


def order_first_dates(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id", "cat", "order_nbr", "order_type_code", "date_id")
    return kpis.order_first_dates(inp.base, inp.src.config)


def order_kpi(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id", "cat", "order_nbr", "order_type_code", "date_id")
    return kpis.order_kpi(inp.base, inp.periods, inp.src.config)


def category_spend(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id", "fy", "fm", "cat")
    return kpis.category_spend(inp.base, inp.src.categories())


def top_product_groups(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *RANKED_COLUMNS, "rcat")
    return rankings.top_product_groups(inp.src, inp.base)


def top_vendors(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *RANKED_COLUMNS, "vendor_id")
    return rankings.top_vendors(inp.src, inp.base)


def top_items_by_sales(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *RANKED_COLUMNS, "item_id")
    return rankings.top_items_by_sales(inp.src, inp.base)


def top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *RANKED_COLUMNS, "item_id")
    return rankings.top_items_by_quantity(inp.src, inp.base)


def top_returns(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *RANKED_COLUMNS, "item_id", "order_type_code")
    return rankings.top_returns(inp.src, inp.base)


def item_labels(spark: SparkSession, root: str) -> DataFrame:
    return rankings.item_labels(read_sources(spark, root))


# -- quotes and projects --------------------------------------------------------------------


def _periods(src: Sources) -> DataFrame:
    return fiscal.fiscal_periods(src.table("dim_fiscaldates"))


def open_quotes(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return quotes.open_quotes(src, _periods(src))


def project_history(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return quotes.project_history(src, _periods(src))


def projects(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return quotes.projects(src, _periods(src))


# -- trends and options ---------------------------------------------------------------------


def category_axis(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_axis(read_sources(spark, root))


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return trends.month_spine(src, _periods(src), src.config)


def day_spine(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return trends.day_spine(src, _periods(src), src.config)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *TREND_COLUMNS)
    return trends.daily_trend(inp.src, inp.base, inp.periods, inp.customers, inp.src.config)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *TREND_COLUMNS)
    return trends.monthly_trend(inp.src, inp.base, inp.periods, inp.customers, inp.src.config)


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, *TREND_COLUMNS)
    return trends.sales_trend(inp.src, inp.base, inp.periods, inp.customers, inp.src.config)


def timeframe_options(spark: SparkSession, root: str) -> DataFrame:
    return options.timeframe_options(_inputs(spark, root, "ship_to_id").customers)


def category_options(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root, "ship_to_id", "fy", "fm", "cat")
    return options.category_options(kpis.spend_kpi(inp.base, inp.src.config),
                                    inp.src.categories(), inp.src.config)


# -- input checks and analyses --------------------------------------------------------------


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(read_sources(spark, root))


def allow_list_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.allow_list_audit(read_sources(spark, root))


def duplicate_ship_to_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_ship_to_report(read_sources(spark, root))


def sales_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publish the invoice lines that arrived more than once and return them."""
    src = read_sources(spark, root)
    with src.intermediates:
        return published(spark, root, "sales_duplicate_lines", quality.sales_duplicate_lines(src))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(read_sources(spark, root))


def order_fulfilment_lag(spark: SparkSession, root: str) -> DataFrame:
    return insights.order_fulfilment_lag(read_sources(spark, root))


def item_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return insights.item_price_stats(read_sources(spark, root))


def quote_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.quote_conversion(read_sources(spark, root))


def sales_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line, counted as reported or under the reason why it is left out."""
    src = read_sources(spark, root)
    return history.sales_coverage(src, _periods(src))


def lapsed_purchases(spark: SparkSession, root: str) -> DataFrame:
    """What each ship-to bought by this point last year but not this year."""
    src = read_sources(spark, root)
    return history.lapsed_purchases(src, _periods(src))


def month_end_history(spark: SparkSession, root: str) -> DataFrame:
    """Month-end sales per ship-to, as known now and at each close."""
    src = read_sources(spark, root)
    return history.month_end_history(src, fiscal.require_cutoffs(src.table("dim_fiscaldates")).cy_asof)


def approx_distinct_items_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_distinct_items_per_customer(read_sources(spark, root))


def approx_heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_heavy_hitter_items(read_sources(spark, root))


def report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the report rows with every section rendered as JSON text, as a website reads them."""
    src = read_sources(spark, root)
    with src.intermediates:
        return published(spark, root, "report_documents", publish.report_documents(report.customer_sales_report(src)))


def dataset_id(root: str) -> str:
    """A stable folder name for outputs derived from the inputs at ``root``."""
    clean = root.rstrip("/")
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return f"{clean.rsplit('/', 1)[-1]}-{digest}"


def inputs_id(spark: SparkSession, root: str) -> str:
    """Identifies the report's input files at ``root`` by path, size and time of change."""
    found = landing.data_files(spark, [table_path(root, name) for name in (*SCHEMAS, "external_report")])
    return hashlib.sha1("\n".join(sorted(f"{of.file} {of.version}" for of in found)).encode()).hexdigest()


def customer_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the report, publish it as a new table version, and return the published table.

    The calendar is validated first; a bad calendar raises before anything is written.
    Publishing replaces the previous version in one step, and a rerun after a stop simply
    publishes again (see ``tables``).
    """
    src = read_sources(spark, root)
    with src.intermediates:
        return published(spark, root, "customer_sales_report", report.customer_sales_report(src))


#: What the second origin calls the report's columns.
EXTERNAL_NAMES = {"account": "customer_id", "customer_num": "legacy_customer"}


def consolidated_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish this origin's report followed by the second origin's rows (``external_report``),
    aligned by column name, and return the published table. A bad calendar raises before
    anything is written; publishing replaces the previous version in one step."""
    src = read_sources(spark, root)
    with src.intermediates:
        rows = publish.consolidate_reports(
            report.customer_sales_report(src),
            spark.read.parquet(table_path(root, "external_report")), renames=EXTERNAL_NAMES)
        return published(spark, root, "consolidated_report", rows, {"inputs": inputs_id(spark, root)})


def published_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """The published consolidated report. A table that is missing, or was built from other input
    files, is published anew first."""
    target = work_dir(spark, "consolidated_report", dataset_id(root))
    current = tables.current_commit(spark, target)
    if current is None or current.meta.get("inputs") != inputs_id(spark, root):
        consolidated_report(spark, root)
    return tables.read_current(spark, target)


def ship_to_lookup(spark: SparkSession, root: str, ship_to_id: str = "01000") -> DataFrame:
    """One ship-to's rows of the published consolidated report."""
    return publish.lookup_ship_to(published_consolidation(spark, root), ship_to_id)


def cross_origin_spend(spark: SparkSession, root: str) -> DataFrame:
    """Both origins' spend added up per legacy customer."""
    return publish.cross_origin_spend(published_consolidation(spark, root))


def report_changes(spark: SparkSession, root: str, loaded_from: str = "2026-06-10 00:00:00") -> DataFrame:
    """Publish the ship-tos whose report row changed through the invoice lines loaded at or after a
    time, and in which sections, and return that table."""
    src = read_sources(spark, root)
    with src.intermediates:
        return published(spark, root, "report_changes", changes.changes_since(src, loaded_from))


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Publish how each ship-to's reported sales tie to its invoice lines and return that table.
    Raises ``ReconciliationError``, after publishing, when a figure does not tie."""
    src = read_sources(spark, root)
    with src.intermediates:
        rows = published(spark, root, "report_reconciliation",
                         reconciliation.reconcile(src, report.customer_sales_report(src)))
    reconciliation.require_ties(rows)
    return rows


def daily_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run everything from the raw lines to the published tables, and return the log of what was written."""
    return daily.run(read_sources(spark, root), spark.read.parquet(table_path(root, "external_report")), EXTERNAL_NAMES,
                     work_dir(spark, "daily_report_run", dataset_id(root)))


# -- landing files ----------------------------------------------------------------------------


def ingest_sales_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the invoice-line files of ``root`` that are new into a clean sales table and a quarantine (under
    the work folder); returns the quarantined lines with their reason."""
    src = read_sources(spark, root)
    out = work_dir(spark, "ingest_sales", dataset_id(root))
    return landing.ingest_files(src, [table_path(root, "fact_sales")], "fact_sales", out).quarantine


def ingest_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the order-line files of ``root`` that are new into a clean orders table and a quarantine;
    returns the quarantined lines with their reason."""
    src = read_sources(spark, root)
    out = work_dir(spark, "ingest_orders", dataset_id(root))
    return landing.ingest_files(src, [table_path(root, "fact_orders")], "fact_orders", out).quarantine
