"""Shared column helpers."""

from stocksight.functions.columns import (
    col_or,
    div,
    first_by_order,
    global_index,
    md5_prefix_int,
    or_default,
    r,
    require_columns,
    running_total,
    utc_day,
    utc_ts,
)

__all__ = [
    "col_or",
    "div",
    "first_by_order",
    "global_index",
    "md5_prefix_int",
    "or_default",
    "r",
    "require_columns",
    "running_total",
    "utc_day",
    "utc_ts",
]
