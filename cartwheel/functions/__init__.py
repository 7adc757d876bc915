"""Column-level helpers: time arithmetic, money and JSON payload parsing.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from cartwheel.functions.money import cents, line_amount
from cartwheel.functions.payloads import parse_payload, payload_field, with_payload
from cartwheel.functions.timefn import (
    as_timestamp,
    date_key,
    day_of_week_sunday_zero,
    hours_between,
    padded_day_name,
    padded_month_name,
    round_to_second,
    whole_days_between,
)

__all__ = [
    "as_timestamp",
    "cents",
    "date_key",
    "day_of_week_sunday_zero",
    "hours_between",
    "line_amount",
    "padded_day_name",
    "padded_month_name",
    "parse_payload",
    "payload_field",
    "round_to_second",
    "whole_days_between",
    "with_payload",
]
