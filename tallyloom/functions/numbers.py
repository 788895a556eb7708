"""Number formatting for saved totals files and bill reports.

Totals files hold doubles the way the usage job prints them: the shortest
decimal that reads back as the value, plain for 0.001 <= |v| < 10^7
('1000.0') and in scientific notation otherwise ('4.15960064E9', '1.0E7').
Reports show money and volume with two decimals, rounded from the double's
exact binary value with ties to even, and without thousands separators.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions here run inside Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def saved_double_text(v: float) -> str:
    """Print a double as the usage job saves it (shortest round-trip digits)."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digit_tuple, exp = Decimal(repr(v)).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    exp += len(digit_tuple) - len(digits)
    lead = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        point = len(digits) + exp
        if exp >= 0:
            whole, frac = digits + "0" * exp, "0"
        elif point > 0:
            whole, frac = digits[:point], digits[point:]
        else:
            whole, frac = "0", "0" * (-point) + digits
        return f"{lead}{whole}.{frac}"
    sci_exp = len(digits) + exp - 1
    frac = digits[1:] or "0"
    return f"{lead}{digits[0]}.{frac}E{sci_exp}"


@F.pandas_udf(StringType())
def _saved_double_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else saved_double_text(float(v)))


def saved_double(c: Column | str) -> Column:
    """Column form of :func:`saved_double_text`.

    Applied only to aggregated totals (a handful of rows per file), so the
    Arrow round trip is negligible next to the aggregation that feeds it.
    """
    return _saved_double_udf(F.col(c) if isinstance(c, str) else c)


def two_decimals(c: Column | str) -> Column:
    """Two-decimal text, exact binary value, ties to even, no separators."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(col, 2), ",", "")


def whole_number(c: Column | str) -> Column:
    """Whole-number text (ties to even), no separators."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(col.cast("double"), 0), ",", "")
