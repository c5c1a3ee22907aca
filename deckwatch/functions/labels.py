"""Display texts built as column expressions.

Numbers are shown with two decimals rounded from the exact binary value, ties
to even, with no grouping separators (``format_number`` with a ``0.00``
pattern does exactly this).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern for two fixed decimals without grouping.
TWO_DECIMALS = "0.00"
# Display format of an event time in the feed.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Start of the proximity alert text; the value, unit and place follow.
PROXIMITY_PREFIX = "CRITICAL ALERT: Distance to next car is "


def is_number(value: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def clean_value(value: Column) -> Column:
    """The value with NaN turned into null, for aggregates that skip both."""
    return F.when(~F.isnan(value), value)


def format_two_decimals(value: Column) -> Column:
    """Value as text with two decimals (SQL ``format_number`` with a pattern)."""
    return F.call_function("format_number", value, F.lit(TWO_DECIMALS))


def two_decimals(value: Column) -> Column:
    """Value as text with two decimals; null for null or NaN."""
    return F.when(is_number(value), format_two_decimals(value))


def value_label(value: Column, unit: Column) -> Column:
    """'<value> <unit>', or just the value when there is no unit."""
    num = two_decimals(value)
    return F.when(unit.isNull(), num).otherwise(F.concat(num, F.lit(" "), unit))


def location_label(lot: Column, floor: Column, section: Column) -> Column:
    """'<lot>, Floor <floor>, Section <section>'; null when a part is missing."""
    return F.concat(lot, F.lit(", Floor "), floor, F.lit(", Section "), section)


def time_label(ts: Column) -> Column:
    """UTC time to the second, fraction truncated."""
    return F.date_format(ts, FEED_TIME_FORMAT)


def proximity_message(value: Column, lot: Column, floor: Column, section: Column) -> Column:
    return F.concat(F.lit(PROXIMITY_PREFIX), format_two_decimals(value),
                    F.lit("cm at "), location_label(lot, floor, section))


def bounded_average(average: Column, least: Column, most: Column) -> Column:
    """An average kept between minimum and maximum, which rounding may push it past."""
    return F.least(F.greatest(average, least), most)
