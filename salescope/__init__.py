"""salescope: a customer sales report and its data jobs, built on Spark DataFrames."""

from salescope.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
