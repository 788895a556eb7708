"""Column expressions that read lines of saved usage-totals files.

A line is 'metric value': stripped of surrounding white space and split on
runs of white space it must give exactly two fields, the second a number.
White space here is Python's: the ASCII controls tab to CR, the file, group,
record and unit separators, and the Unicode space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as str.split() and str.strip() understand it.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(line: Column | str) -> Column:
    return F.regexp_replace(_col(line), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def fields(line: Column | str) -> Column:
    """Array of the line's fields; empty for a blank line."""
    s = stripped(line)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, f"{WHITESPACE_CLASS}+"))


def is_number(c: Column | str) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)
