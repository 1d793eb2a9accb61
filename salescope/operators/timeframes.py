"""Timeframe and money helpers shared by the report sections.

Each base row belongs to the year-to-date timeframe ``fy`` and, inside the flagged months,
also to the month-to-date timeframe ``fm``. Rather than computing every section twice, a row
is expanded to its one or two timeframes and every section groups once by ``tf``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def to_money(col: Column | str) -> Column:
    """Round to cents (half away from zero) as decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def with_timeframes(df: DataFrame) -> DataFrame:
    """Add ``tf`` (fy/fm) and ``per`` (CY/PY): one output row per timeframe of the input row."""
    fy = F.struct(F.lit("fy").alias("tf"), F.col("fy").alias("per"))
    fm = F.when(F.col("fm").isNotNull(),
                F.struct(F.lit("fm").alias("tf"), F.left(F.col("fm"), F.lit(2)).alias("per")))
    both = F.filter(F.array(fy, fm), lambda x: x.isNotNull())
    return df.select("*", F.inline(both))


def with_subtotals(per_cat: DataFrame) -> DataFrame:
    """Figures per category, each once more for all of them: ``g`` is 0 for the category's own and 1, with
    ``cat`` NULL, for the subtotal. Unlike grouping sets this leaves rows dealt out by customer there."""
    scopes = F.array(F.struct(F.lit(0).alias("g"), F.col("cat").alias("scope")),
                     F.struct(F.lit(1).alias("g"), F.lit(None).cast("string").alias("scope")))
    return per_cat.select("*", F.inline(scopes)).drop("cat").withColumnRenamed("scope", "cat")
