"""Fiscal calendar: validate the as-of days and tag the reporting periods.

The calendar marks the current and prior as-of day with ``daily_flag`` 1 and -1. Every
report figure is cut at those days, so a calendar that names zero or several of either
day must stop the run before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class CalendarError(ValueError):
    """The calendar does not name exactly one current and one prior as-of day."""


@dataclass(frozen=True)
class Cutoffs:
    cy_asof: int
    py_asof: int
    # Smallest and largest date key the two periods can hold (a superset range, used to
    # skip fact row groups before the exact period join).
    first_key: str | None = None
    last_key: str | None = None

    @property
    def key_range(self) -> tuple[str, str] | None:
        if self.first_key is None or self.last_key is None:
            return None
        return self.first_key, self.last_key


def _calendar_summary(dates: DataFrame) -> DataFrame:
    """One aggregated row: as-of day counts and ids, and the date keys bounding the years."""
    cy = F.col("daily_flag") == 1
    py = F.col("daily_flag") == -1
    counted = dates.agg(
        F.count(F.when(cy, 1)).alias("cy_days"),
        F.count(F.when(py, 1)).alias("py_days"),
        F.max(F.when(cy, F.col("date_id"))).alias("cy_max"),
        F.max(F.when(py, F.col("date_id"))).alias("py_max"),
        F.min(F.when(F.col("ytd_flag").isin(1, -1), F.col("date_key"))).alias("first_key"),
        F.max(F.when(cy | py, F.col("date_key"))).alias("last_key"),
    )
    return counted.select(
        "cy_days",
        "py_days",
        F.when(F.col("cy_days") == 1, F.col("cy_max")).alias("cy_asof"),
        F.when(F.col("py_days") == 1, F.col("py_max")).alias("py_asof"),
        ((F.col("cy_days") == 1) & (F.col("py_days") == 1)).alias("valid"),
        "first_key",
        "last_key",
    )


def calendar_validation(dates: DataFrame) -> DataFrame:
    """One row: how many days carry each as-of flag, the as-of ids, and whether both are unique."""
    return _calendar_summary(dates).select("cy_days", "py_days", "cy_asof", "py_asof", "valid")


def require_valid(row: Row) -> None:
    """Raise ``CalendarError`` unless the check row is valid."""
    if not row["valid"]:
        raise CalendarError(
            f"calendar must flag exactly one current and one prior as-of day; "
            f"found {row['cy_days']} current and {row['py_days']} prior")


def require_cutoffs(dates: DataFrame) -> Cutoffs:
    """The two as-of day ids, or ``CalendarError`` when the calendar is ambiguous.

    Reads back a single aggregated row, so the cutoffs become literals in every later plan
    (and are pushed into the calendar scan as plain range filters).
    """
    row = _calendar_summary(dates).first()
    require_valid(row)
    return Cutoffs(cy_asof=int(row["cy_asof"]), py_asof=int(row["py_asof"]),
                   first_key=row["first_key"], last_key=row["last_key"])


def fiscal_periods(dates: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Days of the current and prior fiscal year up to each year's as-of day.

    ``fy`` is CY or PY; ``fm`` is CYFM or PYFM inside the flagged months, else NULL.
    """
    cut = cutoffs or require_cutoffs(dates)
    in_cy = (F.col("ytd_flag") == 1) & (F.col("date_id") <= F.lit(cut.cy_asof))
    in_py = (F.col("ytd_flag") == -1) & (F.col("date_id") <= F.lit(cut.py_asof))
    return dates.where(in_cy | in_py).select(
        "date_key",
        "date_id",
        F.when(F.col("ytd_flag") == 1, F.lit("CY")).otherwise(F.lit("PY")).alias("fy"),
        F.when(F.col("mtd_flag") == 1, F.lit("CYFM"))
         .when(F.col("mtd_flag") == -1, F.lit("PYFM")).alias("fm"),
        F.col("date_fiscal_yyyy").alias("yyyy"),
        F.right(F.col("date_fiscal_yyyymm"), F.lit(2)).alias("mm"),
    )
