"""Strict parsing of numbers typed by operators.

After trimming surrounding white space the text must be an optional sign,
ASCII digits with an optional '.' fraction (at least one digit overall) and an
optional exponent. NaN, thousands separators and digits of other scripts are
not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text after trimming.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading or trailing white space: ASCII spaces and controls, the information
# separators 0x1C-0x1F, NEL and every Unicode space, line and paragraph separator.
_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+$"


def parse_number(text: Column) -> Column:
    """Double parsed from ``text``, or null when it is not a plain number."""
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))
