"""String helpers for display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(col: Column | str) -> Column:
    """Display form of a label: strip outer spaces, then delete every '&'.

    The order matters: ``' A & B '`` becomes ``'A  B'`` (two inner spaces stay).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.trim(c), F.lit("&"), F.lit(""))
