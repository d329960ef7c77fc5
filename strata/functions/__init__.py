"""Column expressions shared by the pipeline: parsing, money and calendar."""

from strata.functions.columns import (
    line_amount,
    money_parts,
    money_sum,
    money_total,
    order_date_from_text,
    timestamp_from_text,
    utc_timestamp_from_text,
)

__all__ = [
    "line_amount",
    "money_parts",
    "money_sum",
    "money_total",
    "order_date_from_text",
    "timestamp_from_text",
    "utc_timestamp_from_text",
]
