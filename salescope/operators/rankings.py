"""Ranked lists: top product groups, vendors, items by sales and quantity, and returns.

All five lists share one pipeline:

1. ``period_totals``: fan each base row out to the keys the lists rank (product group,
   vendor, item, returned item), sum both years by customer, timeframe, category and key, rounded
   to cents; then add the all-categories scope by re-summing those rounded totals. One
   aggregation serves every list, and its totals are dealt out by customer for the steps after it.
2. Rank this year's totals per list within customer, timeframe and scope (``rank`` keeps
   ties, NULL measures last) and keep rank <= N. The literal bound on the rank lets Spark
   drop longer tails before the window (``WindowGroupLimit``).
3. Show last year's total of the same customer, timeframe, scope and key beside it, except for
   NULL keys and NULL categories, which have no prior year.
4. Attach display labels (broadcast lookups, one label row per key).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.config import DEFAULT_CONFIG, ReportConfig
from salescope.functions.text import clean_label
from salescope.operators.timeframes import to_money, with_timeframes
from salescope.sources.tables import Sources


@dataclass(frozen=True)
class ListSpec:
    """One ranked list: which base column it ranks, by which measure, and how many."""

    name: str
    totals: str          # which totals it ranks: rcat, vendor, item or return
    key: str             # the base column holding the ranked key
    measure: str         # sls or qty
    ascending: bool      # lowest first (returns) or highest first
    n: int
    zero_when_absent: bool


def list_specs(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, ListSpec]:
    specs = [
        ListSpec("rcat", "rcat", "rcat", "sls", False, config.top_groups, False),
        ListSpec("vendors", "vendor", "vendor_id", "sls", False, config.top_n, True),
        ListSpec("item_sls", "item", "item_id", "sls", False, config.top_n, True),
        ListSpec("item_qty", "item", "item_id", "qty", False, config.top_n, True),
        ListSpec("returns", "return", "item_id", "sls", True, config.top_n, True),
    ]
    return {s.name: s for s in specs}


def period_totals(base: DataFrame, specs: list[ListSpec],
                  config: ReportConfig = DEFAULT_CONFIG, dealt: bool = False) -> DataFrame:
    """Rounded sales and summed quantity of both years per cust, tf, scope, totals kind and key.

    Every base row is fanned out to the kinds of totals the requested lists need (its
    product group, vendor, item and, for return order types, returned item), so all lists
    share one aggregation. ``is_all`` marks the all-categories scope, whose ``cat`` is
    ``config.all_key``; its totals re-sum the per-category rounded totals.
    Returns cust, tf, is_all, cat, kind, key, sls, qty, rows (this year's, with its number of base
    rows), py_sls, py_qty. The rows of a customer are in one partition. ``dealt`` says that those of
    ``base`` are already.
    """
    kinds = {s.totals: s.key for s in specs}
    is_return = ~F.col("order_type_code").isin(*config.non_return_types)
    fan = []
    for kind, column in kinds.items():
        keep = is_return if kind == "return" else F.lit(True)
        fan.append(F.when(keep, F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key"))))
    t = with_timeframes(base.select(
        "ship_to_id", "fy", "fm", "cat", "qty", "sls",
        F.inline(F.filter(F.array(*fan), lambda x: x.isNotNull()))))

    def of_year(per: str, column: str) -> Column:
        return F.when(F.col("per") == per, F.col(column))
    per_cat = t.groupBy(F.col("ship_to_id").alias("cust"), "tf", "cat", "kind", "key").agg(
        to_money(F.sum(of_year("CY", "sls"))).alias("sls"), F.sum(of_year("CY", "qty")).alias("qty"),
        F.count(F.when(F.col("per") == "CY", 1)).alias("rows"),
        to_money(F.sum(of_year("PY", "sls"))).alias("py_sls"), F.sum(of_year("PY", "qty")).alias("py_qty"))
    # From here on every step works within a customer: dealing the totals out by customer once serves
    # the subtotals, the ranking and the nesting of the lists.
    scopes = F.array(F.struct(F.lit(False).alias("is_all"), F.col("cat").alias("scope")),
                     F.struct(F.lit(True).alias("is_all"), F.lit(config.all_key).alias("scope")))
    return ((per_cat if dealt else per_cat.repartition("cust")).select("*", F.inline(scopes))
            .groupBy("cust", "tf", "is_all", F.col("scope").alias("cat"), "kind", "key")
            .agg(to_money(F.sum("sls")).alias("sls"), F.sum("qty").alias("qty"), F.sum("rows").alias("rows"),
                 to_money(F.sum("py_sls")).alias("py_sls"), F.sum("py_qty").alias("py_qty")))


def rank_current_year(totals: DataFrame, specs: list[ListSpec]) -> DataFrame:
    """This year's totals ranked per list within cust, tf and scope; ties kept (``rank``),
    NULL measures last. Keeps each list's top N."""
    lists_of = None
    order_value = None
    limit = None
    for kind in {s.totals for s in specs}:
        names = F.array(*[F.lit(s.name) for s in specs if s.totals == kind])
        lists_of = (F.when(F.col("kind") == kind, names) if lists_of is None
                    else lists_of.when(F.col("kind") == kind, names))
    for s in specs:
        measure = F.col(s.measure).cast("decimal(38,2)")
        value = measure if s.ascending else -measure
        order_value = (F.when(F.col("list") == s.name, value) if order_value is None
                       else order_value.when(F.col("list") == s.name, value))
        limit = (F.when(F.col("list") == s.name, F.lit(s.n)) if limit is None
                 else limit.when(F.col("list") == s.name, F.lit(s.n)))
    cy = (totals.where(F.col("rows") > 0).drop("rows")
          .withColumn("list", F.explode(lists_of))
          .withColumn("order_value", order_value))
    scope = Window.partitionBy("cust", "list", "tf", "is_all", "cat").orderBy(
        F.col("order_value").asc_nulls_last())
    longest = max(s.n for s in specs)
    ranked = cy.withColumn("r", F.rank().over(scope)).where(F.col("r") <= longest)
    return ranked.where(F.col("r") <= limit).drop("order_value")


def ranked_lists(base: DataFrame, specs: list[ListSpec],
                 config: ReportConfig = DEFAULT_CONFIG, dealt: bool = False) -> DataFrame:
    """The shared ranking pipeline for several lists at once.

    Returns list, cust, tf, is_all, cat, key, sls, qty, py_sls, py_qty, r. Prior-year
    figures of lists that show 0 for a missing year are 0, the others NULL. A NULL key or
    category has no prior year.
    """
    ranked = rank_current_year(period_totals(base, specs, config, dealt), specs)
    zero = [s.name for s in specs if s.zero_when_absent]
    zero_fill = F.col("list").isin(*zero) if zero else F.lit(False)

    def prior(column: str, kind: str) -> Column:
        known = F.when(F.col("key").isNotNull() & F.col("cat").isNotNull(), F.col(column))
        return F.when(zero_fill, F.coalesce(known, F.lit(0).cast(kind))).otherwise(known).alias(column)
    return ranked.select("list", "cust", "tf", "is_all", "cat", "key", "sls", "qty",
                         prior("py_sls", "decimal(18,2)"), prior("py_qty", "bigint"), "r")


def _money_columns() -> list[Column]:
    return [
        F.col("sls").alias("slscy"),
        F.col("py_sls").alias("slspy"),
        (F.col("sls") - F.col("py_sls")).cast("decimal(18,2)").alias("slsvar"),
        F.col("qty").alias("qtycy"),
        F.col("py_qty").alias("qtypy"),
    ]


# -- labels --------------------------------------------------------------------------------


def group_labels(src: Sources) -> DataFrame:
    """product_group_id -> rcatdesc, from the group's lowest product_group_key."""
    def build() -> DataFrame:
        g = src.table("dim_productgroup")
        return (g.groupBy("product_group_id")
                .agg(F.min_by("product_group_desc", "product_group_key").alias("desc"))
                .select(F.col("product_group_id").alias("rcat"),
                        clean_label("desc").alias("rcatdesc")))
    return src.small("labels:groups", build, ("dim_productgroup",))


def vendor_labels(src: Sources) -> DataFrame:
    """vendor id (as legacy vendor number) -> vendor, from the lowest supplier_key."""
    def build() -> DataFrame:
        s = src.table("dim_supplier").where(F.col("legacy_vendor_nbr").isNotNull())
        return (s.groupBy("legacy_vendor_nbr")
                .agg(F.min_by("vendor_name", "supplier_key").alias("name"))
                .select(F.col("legacy_vendor_nbr").alias("vendor_id"),
                        clean_label("name").alias("vendor")))
    return src.small("labels:vendors", build, ("dim_supplier",))


def item_labels(src: Sources) -> DataFrame:
    """Display labels of every item: item_id, item, itemdesc, vendor.

    One row per distinct item_id, from its lowest item_key. The vendor is the supplier with
    the lowest supplier_key on the inventory bridge of that item_key; NULL without a bridge
    row or when that supplier is unknown.
    """
    def build() -> DataFrame:
        items = (src.table("dim_item").groupBy("item_id")
                 .agg(F.min_by(F.struct("item_key", "item_desc"), "item_key").alias("i"))
                 .select("item_id", "i.item_key", "i.item_desc"))
        bridge = (src.table("dim_invloc").groupBy("item_key")
                  .agg(F.min("supplier_key").alias("supplier_key")))
        names = src.table("dim_supplier").select("supplier_key", "vendor_name")
        return (items.join(bridge, "item_key", "left")
                .join(names, "supplier_key", "left")
                .select("item_id",
                        clean_label("item_id").alias("item"),
                        clean_label("item_desc").alias("itemdesc"),
                        clean_label("vendor_name").alias("vendor")))
    return src.small("labels:items", build, ("dim_item",))


# -- the five lists ------------------------------------------------------------------------


def shape_list(src: Sources, ranked: DataFrame, name: str) -> DataFrame:
    """One list's rows of ``ranked_lists`` output, with its labels and output columns."""
    rows = ranked.where(F.col("list") == name)
    if name == "rcat":
        return (rows.withColumnRenamed("key", "rcat").join(group_labels(src), "rcat", "left")
                .select("cust", "tf", "cat", "rcat", "rcatdesc",
                        F.col("sls").alias("cy"), F.col("py_sls").alias("py"), "r"))
    if name == "vendors":
        return (rows.withColumnRenamed("key", "vendor_id").join(vendor_labels(src), "vendor_id", "left")
                .select("cust", "tf", "cat", "vendor_id", "vendor", *_money_columns(), "r"))
    return (rows.withColumnRenamed("key", "item_id").join(item_labels(src), "item_id", "left")
            .select("cust", "tf", "cat", "item_id", "vendor", "item", "itemdesc",
                    *_money_columns(), "r"))


def labelled_lists(src: Sources, base: DataFrame, dealt: bool = False) -> DataFrame:
    """All five lists in one frame, ranked and labelled in one pass; ``list`` names each row's list.

    Returns list, cust, tf, cat, r, rcatdesc, cy, py (product groups) and vendor, item, itemdesc,
    slscy, slspy, slsvar, qtycy, qtypy (the other lists).
    """
    ranked = ranked_lists(base, list(list_specs(src.config).values()), src.config, dealt)
    keyed = ranked.select(
        "*", F.when(F.col("list") == "rcat", F.col("key")).alias("rcat"),
        F.when(F.col("list") == "vendors", F.col("key")).alias("vendor_id"),
        F.when(~F.col("list").isin("rcat", "vendors"), F.col("key")).alias("item_id"))
    return (keyed.join(group_labels(src), "rcat", "left")
            .join(vendor_labels(src).withColumnRenamed("vendor", "ranked_vendor"), "vendor_id", "left")
            .join(item_labels(src), "item_id", "left")
            .select("list", "cust", "tf", "cat", "r", "rcatdesc", F.col("sls").alias("cy"), F.col("py_sls").alias("py"),
                    F.coalesce("ranked_vendor", "vendor").alias("vendor"), "item", "itemdesc", *_money_columns()))


def ranked_sections(src: Sources, base: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Several lists from one shared pipeline, keyed by list name."""
    specs = list_specs(src.config)
    wanted = [specs[n] for n in (names or list(specs))]
    ranked = ranked_lists(base, wanted, src.config)
    return {s.name: shape_list(src, ranked, s.name) for s in wanted}


def top_product_groups(src: Sources, base: DataFrame) -> DataFrame:
    """Top product groups by this year's sales, per category and over all categories.

    Last year is NULL when the group had no prior-year sales in that scope.
    Returns cust, tf, cat, rcat, rcatdesc, cy, py, r.
    """
    return ranked_sections(src, base, ["rcat"])["rcat"]


def top_vendors(src: Sources, base: DataFrame) -> DataFrame:
    """Top vendors by this year's sales; last year 0 when absent.

    Returns cust, tf, cat, vendor_id, vendor, slscy, slspy, slsvar, qtycy, qtypy, r.
    """
    return ranked_sections(src, base, ["vendors"])["vendors"]


def top_items_by_sales(src: Sources, base: DataFrame) -> DataFrame:
    """Top items by this year's sales. Returns cust, tf, cat, item_id, vendor, item,
    itemdesc, slscy, slspy, slsvar, qtycy, qtypy, r."""
    return ranked_sections(src, base, ["item_sls"])["item_sls"]


def top_items_by_quantity(src: Sources, base: DataFrame) -> DataFrame:
    """Top items by this year's shipped quantity; same columns as ``top_items_by_sales``."""
    return ranked_sections(src, base, ["item_qty"])["item_qty"]


def top_returns(src: Sources, base: DataFrame) -> DataFrame:
    """Most-returned items: lowest (most negative) sales first, over return order types
    only (any non-null type outside the non-return list); same columns as
    ``top_items_by_sales``."""
    return ranked_sections(src, base, ["returns"])["returns"]
