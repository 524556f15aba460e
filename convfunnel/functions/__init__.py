"""Column expressions shared by the operators."""

from convfunnel.functions.clicks import secondary_click_id
from convfunnel.functions.time import (
    day_bounds,
    day_range,
    epoch_micros,
    format_at_offset,
    micros_between,
    parse_day,
    shift_micros,
    utc_instant,
)

__all__ = [
    "day_bounds",
    "day_range",
    "epoch_micros",
    "format_at_offset",
    "micros_between",
    "parse_day",
    "secondary_click_id",
    "shift_micros",
    "utc_instant",
]
