"""Date-key helpers. Keys are ``yyyyMMdd`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_key(col: Column | str) -> Column:
    """The day a key names, or NULL unless it is exactly eight digits naming a real day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_valid_date_key(col: Column | str) -> Column:
    """True when the key is eight digits naming a real calendar day (never NULL)."""
    return F.coalesce(parse_date_key(col).isNotNull(), F.lit(False))
