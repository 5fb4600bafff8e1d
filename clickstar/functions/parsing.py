"""Parsing of raw event text into typed values.

Every function returns null for text it cannot parse, never raises, and uses
only built-in expressions, so parsing stays inside whole-stage code generation.
Each field is checked with a single anchored regular expression; the parts are
then cut out by position, which the checked shape makes safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event times: a date, optionally 'T' or one space and a time of day,
# then optionally '.' with 1 to 6 fraction digits and 'Z' or a +HH:mm / -HH:mm offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"

# A decimal numeral: optional sign, digits, optional '.' and digits.
NUMERAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
# A numeral whose fraction, if any, is all zeros.
WHOLE_NUMERAL_PATTERN = r"^[+-]?\d+(\.0+)?\z"

# White space removed from both ends of numbers: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITESPACE))


def parse_event_timestamp(col: Column) -> Column:
    """Parse raw event time text into a UTC wall-clock ``timestamp_ntz``.

    Text without an offset is UTC; an offset is converted to UTC. The result is
    rounded half up to whole seconds. Impossible dates or times, other shapes and
    seven or more fraction digits give null. The parse does not depend on the
    session time zone.
    """
    text = col
    n = F.length(text)
    has_time = n >= 19
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    hour = F.when(has_time, F.substring(text, 12, 2).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(text, 15, 2).try_cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(text, 18, 2).try_cast("int")).otherwise(F.lit(0))
    # After the seconds come an optional '.' and digits, then an optional zone.
    rounds_up = (F.substring(text, 20, 1) == ".") & (F.substring(text, 21, 1) >= F.lit("5"))
    zone = F.substring(text, -6, 6)
    has_offset = (n > 19) & F.substring(zone, 1, 1).isin("+", "-") & (F.substring(zone, 4, 1) == ":")
    zone_hours = F.substring(zone, 2, 2).try_cast("int")
    zone_minutes = F.substring(zone, 5, 2).try_cast("int")
    offset_minutes = F.when(
        has_offset,
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (zone_hours * 60 + zone_minutes),
    ).otherwise(F.lit(0))
    in_range = (second <= 59) & (~has_offset | ((zone_hours <= 18) & (zone_minutes <= 59)))
    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # Rounding up and the shift to UTC, applied as one adjustment in seconds.
    adjust = F.when(rounds_up, F.lit(1)).otherwise(F.lit(0)) - offset_minutes * 60
    utc = F.timestamp_add("SECOND", adjust, wall)
    return F.when(text.rlike(TIMESTAMP_PATTERN) & in_range, utc)


def is_whole_number(col: Column) -> Column:
    """True when the trimmed text is a whole decimal numeral that fits a signed 64-bit integer."""
    return parse_whole_number(col).isNotNull()


def parse_whole_number(col: Column) -> Column:
    """The ``bigint`` a trimmed whole decimal numeral denotes ('7.0' gives 7), else null.

    The integer part is cast on its own, so fractions of zeros never round and values
    beyond the 64-bit range give null.
    """
    text = strip_whitespace(col)
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(WHOLE_NUMERAL_PATTERN), integer_part.try_cast("bigint"))


def parse_amount(col: Column) -> Column:
    """A trimmed decimal numeral rounded half away from zero to 2 places, as ``decimal(38,2)``.

    Null when the text is not a numeral. Callers check the magnitude against the
    column's limit before narrowing to ``decimal(10,2)``.
    """
    text = strip_whitespace(col)
    return F.when(text.rlike(NUMERAL_PATTERN), text.try_cast("decimal(38,2)"))
