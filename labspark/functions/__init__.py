"""Scalar column expressions used across the jobs."""

from labspark.functions.expressions import (
    DEFAULT_AS_OF,
    adjust_money,
    as_client_code,
    calendar_day,
    elapsed_days,
    instant,
    month_start,
    query_time,
    round_half_up,
    set_members,
    trim_whitespace,
    utc_date,
)

__all__ = [
    "DEFAULT_AS_OF",
    "adjust_money",
    "as_client_code",
    "calendar_day",
    "elapsed_days",
    "instant",
    "month_start",
    "query_time",
    "round_half_up",
    "set_members",
    "trim_whitespace",
    "utc_date",
]
