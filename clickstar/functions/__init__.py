"""Column expressions shared by the operators; all run inside the JVM."""

from clickstar.functions.parsing import (
    is_whole_number,
    parse_amount,
    parse_event_timestamp,
    parse_whole_number,
    strip_whitespace,
)
from clickstar.functions.rates import percent, rounded_ratio
from clickstar.functions.time import floor_to_hour, floor_to_minute

__all__ = [
    "floor_to_hour",
    "floor_to_minute",
    "is_whole_number",
    "parse_amount",
    "parse_event_timestamp",
    "parse_whole_number",
    "percent",
    "rounded_ratio",
    "strip_whitespace",
]
