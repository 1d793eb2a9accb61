"""Run parameters of the customer sales report.

Everything a business user might want to change lives in one frozen dataclass, so a
run is fully described by its inputs plus one ``ReportConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportConfig:
    # Length of the vendor, item and return lists (ties are kept, so a list can be longer).
    top_n: int = 50
    # Length of the product-group list.
    top_groups: int = 10
    # Order types whose invoices count as orders.
    order_types: tuple[str, ...] = ("NS", "CC", "QP")
    # Order types that are not returns; every other non-null type is a return.
    non_return_types: tuple[str, ...] = ("CC", "QP", "NS", "DC")
    # Category hidden from the daily trend and the category options.
    hidden_category: str = "0"
    # Weekdays kept in the daily trend (1 = Sunday .. 7 = Saturday).
    weekday_from: int = 2
    weekday_to: int = 6
    # Quotes and projects are keyed by account: the first characters of a ship-to id.
    account_prefix_len: int = 5
    # Label written into the origin column of every report row.
    origin: str = "P21"
    # Label of the all-categories subtotal, and how it is shown in the options list.
    all_key: str = "all"
    all_label: str = "All"
    # Largest table (in bytes, estimated from its rows and columns) that is broadcast to every task.
    broadcast_max_bytes: int = 200_000_000


DEFAULT_CONFIG = ReportConfig()
