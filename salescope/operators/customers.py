"""Customer-level operators: the report's row set and each ship-to's header.

A ship-to may own several customer rows. Every lookup by ship-to uses the row with the
lowest ``customer_key``, so no join multiplies report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.tables import Sources


def canonical_customers(dim_customer: DataFrame) -> DataFrame:
    """One row per ship_to_id: the attributes of its lowest customer_key."""
    attrs = [c for c in dim_customer.columns if c != "ship_to_id"]
    picked = F.min_by(F.struct(*attrs), F.col("customer_key")).alias("row")
    return dim_customer.groupBy("ship_to_id").agg(picked).select("ship_to_id", "row.*")


def ship_tos(src: Sources) -> DataFrame:
    """``canonical_customers`` of the customer table, built once per run so every reader
    shares one aggregation (Spark reuses its shuffle within a plan)."""
    return src.memo("customers:canonical", lambda: canonical_customers(src.table("dim_customer")))


def active_customers(src: Sources, base: DataFrame) -> DataFrame:
    """Ship-tos with at least one base line in either year: the report's rows.

    Returns ship_to_id, customer_id, legacy_customer (from the ship-to's lowest customer_key).
    """
    sold = base.select("ship_to_id").distinct()
    return (ship_tos(src).join(sold, "ship_to_id", "left_semi")
            .select("ship_to_id", "customer_id", "legacy_customer"))


def customer_profile(src: Sources) -> DataFrame:
    """Account, name, creation time and freight terms of every ship-to."""
    cust = ship_tos(src)
    freight = src.freight_codes().select("freightcode_key", "freight_cd", "freight_desc")
    return (cust.join(freight, "freightcode_key", "left")
            .select("ship_to_id", "customer_id", "ship_to_name", "date_created",
                    "freight_cd", "freight_desc"))


def credit_status(src: Sources) -> DataFrame:
    """Each credit fact with its ship-to, terms, limit and the amount shown as past due.

    The past-due figure is the fact's amount paid, as the published report has always shown it.
    """
    return src.table("fact_credit").select(
        "custcredit_key", "terms_key", "ship_to_id",
        F.col("credit_limit").alias("crd_limit"),
        F.col("amount_paid").alias("curr_due"),
    )


def last_purchase(src: Sources, sales: DataFrame | None = None) -> DataFrame:
    """Each ship-to's latest invoice day over all history, any order type, any customer.

    Lines are first reduced to one latest day per customer_key (partial aggregation before
    the shuffle), so a hot customer costs one row, not a skewed join. Lines whose customer
    is unknown land in one NULL ship-to row.
    """
    fact = sales if sales is not None else src.table("fact_sales")
    days = src.small("calendar:dt", lambda: src.table("dim_fiscaldates").select(
        F.col("date_key").alias("invoice_date_key"), "dt"), ("dim_fiscaldates",))
    per_key = (fact.select("invoice_date_key", "customer_key")
               .join(days, "invoice_date_key", "left")
               .groupBy("customer_key").agg(F.max("dt").alias("last_purchased")))
    # Both sides have a row per customer: they meet in a shuffle, so that neither is sent to every task.
    cust = src.table("dim_customer").select("customer_key", "ship_to_id").hint("merge")
    return (per_key.join(cust, "customer_key", "left")
            .groupBy("ship_to_id").agg(F.max("last_purchased").alias("last_purchased")))


def customer_header(src: Sources, customers: DataFrame,
                    last_purchased: DataFrame | None = None) -> DataFrame:
    """The ``cust_data`` rows of active ship-tos: one per credit fact (or one without credit)."""
    profile = customer_profile(src).join(customers.select("ship_to_id"), "ship_to_id", "left_semi")
    credit = credit_status(src)
    lp = last_purchased if last_purchased is not None else last_purchase(src)
    terms = src.terms().select("terms_key", "terms_desc")
    return (profile
            .join(credit, "ship_to_id", "left")
            .join(lp, "ship_to_id", "left")
            .join(terms, "terms_key", "left")
            .select(
                F.col("ship_to_id").alias("cust"),
                F.col("ship_to_id").alias("custnum"),
                F.trim("ship_to_name").alias("custname"),
                F.col("date_created").cast("date").alias("established"),
                F.col("last_purchased").alias("lastpurchased"),
                F.col("crd_limit").alias("credit"),
                F.col("terms_desc").alias("creditterms"),
                F.col("curr_due").alias("pastdue"),
                F.col("freight_desc").alias("freightterms"),
            ))
