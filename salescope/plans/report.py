"""The customer sales report: one row per active ship-to with fourteen nested sections.

Plan shape:

1. Validate the calendar (stop before any output when the as-of days are ambiguous).
2. Select the base lines once and store them as Parquet, dealt out by ship-to: every section reads
   its own columns and adds up its lines where they are. The row set and the sales totals that several
   sections show are stored too.
3. Build the flat sections (header, KPIs, ranked lists, trends, options).
4. Nest: union the small per-ship-to sections into one frame (one struct column per section) and
   group once by ship_to_id with a ``collect_list`` per section; the ranked lists, which are
   already dealt out by ship-to, are grouped where they are. Elements are collected as structs
   whose field order is the wanted element order and sorted with ``sort_array``, so the
   order never depends on the input order or partitioning. The trend section arrives already nested (see ``trends.trend_arrays``).
5. Quotes and projects belong to accounts: they are nested once per account and attached to
   each ship-to by its account prefix, before the long sections join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators import customers as cust_ops
from salescope.operators import kpis, options, quotes, rankings, trends
from salescope.operators.fiscal import Cutoffs, fiscal_periods, require_cutoffs
from salescope.operators.sales import BASE_KEYS, period_key_range, report_lines
from salescope.sources.tables import Sources

LIST_FIELDS = ["tf", "cat", "vendor", "item", "itemdesc", "slscy", "slspy", "slsvar", "qtycy", "qtypy"]
QUOTE_FIELDS = ["tf", "dt", "city", "state", "ordernbr", "tknby", "amount"]

# Element fields of every section, in output order.
SECTION_FIELDS: dict[str, list[str]] = {
    "cust_data": ["custnum", "custname", "established", "lastpurchased", "credit",
                  "creditterms", "pastdue", "freightterms"],
    "spend": ["tf", "cat", "cy", "py"],
    "orders": ["tf", "cat", "cy", "py"],
    "trend": ["tf", "cat", "dt", "cy", "py"],
    "cat": ["tf", "cat", "catdesc", "cy", "py"],
    "rcat": ["tf", "cat", "rcatdesc", "cy", "py"],
    "vendors": ["tf", "cat", "vendor", "slscy", "slspy", "slsvar", "qtycy", "qtypy"],
    "item_sls": LIST_FIELDS,
    "item_qty": LIST_FIELDS,
    "returns": LIST_FIELDS,
    "quotes": QUOTE_FIELDS,
    "projects": QUOTE_FIELDS,
    "tf": ["key", "value"],
    "category": ["key", "value"],
}

#: Ship-tos whose report rows one task assembles: their long sections are what it holds in memory.
SHIP_TOS_PER_TASK = 500

REPORT_COLUMNS = ["origin", "customer_id", "ship_to_id", "legacy_customer", *SECTION_FIELDS]


@dataclass
class ReportInputs:
    """What every section is built from: validated periods, the base table, the row set."""

    src: Sources
    cutoffs: Cutoffs
    periods: DataFrame
    base: DataFrame
    customers: DataFrame
    #: How what several sections read is kept: see ``Intermediates.store``.
    materialize: str


def prepare(src: Sources, materialize_base: str = "parquet", columns: Iterable[str] = BASE_KEYS) -> ReportInputs:
    """Validate the calendar, then build (and materialise) the base table, with the named key
    columns, and the row set."""
    cutoffs = require_cutoffs(src.table("dim_fiscaldates"))
    periods = src.small("periods", lambda: fiscal_periods(src.table("dim_fiscaldates"), cutoffs),
                        ("dim_fiscaldates",))
    lines = report_lines(src, periods, cutoffs.key_range or period_key_range(periods), columns=columns)
    if materialize_base == "parquet":
        parts = src.table_rows(("dim_customer",))[0] // SHIP_TOS_PER_TASK + 1
        base = src.intermediates.store_dealt(lines, "ship_to_id", parts)
    else:
        base = src.intermediates.store(lines, materialize_base)
    customers = src.intermediates.store(cust_ops.active_customers(src, base), materialize_base)
    return ReportInputs(src, cutoffs, periods, base, customers, materialize_base)


# -- flat sections, each keyed by ``cust`` --------------------------------------------------


def flat_sections(inp: ReportInputs) -> dict[str, DataFrame]:
    src, base, periods, customers = inp.src, inp.base, inp.periods, inp.customers
    cfg = src.config
    totals = src.intermediates.store(kpis.year_totals(base), inp.materialize)
    spend = kpis.spend_of(totals, cfg)
    return {
        "cust_data": cust_ops.customer_header(src, customers),
        "spend": spend,
        "orders": kpis.order_kpi(base, periods, cfg),
        "cat": kpis.category_spend_of(totals, src.categories()),
        "tf": options.timeframe_options(customers),
        "category": options.category_options(spend, src.categories(), cfg),
    }


LISTS = ["rcat", "vendors", "item_sls", "item_qty", "returns"]


def array_sections(inp: ReportInputs) -> dict[str, DataFrame]:
    """Sections built directly as one ordered array per ship-to: ship_to_id, <section>."""
    return {"trend": trends.trend_arrays(inp.src, inp.base, inp.periods, inp.customers,
                                         inp.src.config)}


def account_sections(inp: ReportInputs) -> dict[str, DataFrame]:
    return {
        "quotes": quotes.open_quotes(inp.src, inp.periods),
        "projects": quotes.projects(inp.src, inp.periods),
    }


# -- element order --------------------------------------------------------------------------


def _sortable(name: str, config_all: str) -> tuple[Column, Callable[[Column], Column]]:
    """A struct whose field order is the section's element order, and the function that
    turns a sorted element back into the section's payload (dropping helper fields).

    Sorting these structs with ``sort_array`` orders the elements as the report wants:
    the listed sort keys first, the remaining payload fields breaking ties, nulls first.
    """
    fields = SECTION_FIELDS[name]
    if name == "rcat":
        order = ["tf", "cat", "cy_desc", "rcatdesc", "py", "cy"]
        extra = {"cy_desc": -F.col("cy")}
    elif name in ("vendors", "item_sls", "item_qty", "returns"):
        order = ["tf", "cat", "r", *[f for f in fields if f not in ("tf", "cat")]]
        extra = {}
    elif name == "category":
        order = ["not_all", "value", "key"]
        extra = {"not_all": F.col("key") != config_all}
    else:
        return F.struct(*fields), lambda x: x
    sortable = F.struct(*[(extra[f] if f in extra else F.col(f)).alias(f) for f in order])
    return sortable, lambda x: F.struct(*[x[f].alias(f) for f in fields])


def _nest(tagged: DataFrame, key: str, names: list[str], config_all: str) -> DataFrame:
    aggs = []
    for n in names:
        _, payload = _sortable(n, config_all)
        aggs.append(F.transform(F.sort_array(F.collect_list(f"__{n}")), payload).alias(n))
    return tagged.groupBy(key).agg(*aggs)


def _tagged_lists(lists: DataFrame, key: str, config_all: str) -> DataFrame:
    """The ranked lists' rows, each with the struct column of its own list filled."""
    return lists.select(F.col("cust").alias(key), *[
        F.when(F.col("list") == n, _sortable(n, config_all)[0]).alias(f"__{n}") for n in LISTS])


def _tagged_union(frames: dict[str, DataFrame], key: str, config_all: str) -> DataFrame:
    """One row per section row: the key plus one struct column per section (others NULL)."""
    union = None
    for n, df in frames.items():
        part = df.select(F.col("cust").alias(key), _sortable(n, config_all)[0].alias(f"__{n}"))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    return union


def nest_report(inp: ReportInputs, flat: dict[str, DataFrame], arrays_of: dict[str, DataFrame],
                by_account: dict[str, DataFrame]) -> DataFrame:
    """Assemble the report rows from the ranked lists, flat and pre-nested sections. Empty sections are ``[]``."""
    cfg = inp.src.config
    lists = _tagged_lists(rankings.labelled_lists(inp.src, inp.base, inp.materialize == "parquet"), "ship_to_id", cfg.all_key)
    per_account = _nest(_tagged_union(by_account, "account", cfg.all_key), "account",
                        list(by_account), cfg.all_key)
    # Accounts are attached first, to the narrow row set: everything after is joined by ship-to, so
    # that the long sections stay where they were nested.
    rows = (inp.customers.withColumn("account", F.left(F.col("ship_to_id"), F.lit(cfg.account_prefix_len)))
            .join(per_account, "account", "left"))
    for nested in (_nest(_tagged_union(flat, "ship_to_id", cfg.all_key), "ship_to_id", list(flat), cfg.all_key),
                   _nest(lists, "ship_to_id", LISTS, cfg.all_key), *arrays_of.values()):
        rows = rows.join(nested, "ship_to_id", "left")
    arrays = {}
    for n in SECTION_FIELDS:
        arr_type = rows.schema[n].dataType
        arrays[n] = F.coalesce(F.col(n), F.array().cast(arr_type)).alias(n)
    return rows.select(F.lit(cfg.origin).alias("origin"), "customer_id", "ship_to_id",
                       "legacy_customer", *[arrays[n] for n in SECTION_FIELDS])


def customer_sales_report(src: Sources, materialize_base: str = "parquet") -> DataFrame:
    """Build the report. Raises CalendarError on a bad calendar, before anything is written.

    The rows are computed when they are read, from tables that ``src.intermediates`` holds until
    then: use it as a context manager around the build and the writing of its result."""
    inp = prepare(src, materialize_base)
    return nest_report(inp, flat_sections(inp), array_sections(inp), account_sections(inp))
