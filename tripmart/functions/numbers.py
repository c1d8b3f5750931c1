"""Column expressions for floating-point numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    regexp_replace,
    rint,
    signum,
    when,
)

BAND_WIDTH = 0.002


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.abs(number) < math.inf


def magnitude_band(number: Column | str, width: float = BAND_WIDTH) -> Column:
    """Return a log-scale bucket id that is non-decreasing in `number`. `width` is the approximate relative width."""
    return rint(signum(number) * log1p(F.abs(number)) / width)


def shortest_float_text(number: Column) -> Column:
    """Format a float as the shortest string that round-trips, e.g. `12.0`, `15.3`, `1.0E7`, `1.0E-4` or `NaN`.

    Java versions before 19 print extra digits for some very large and very small values. Formatting those explicitly
    gives the same string, and therefore the same hash, on every Java version.
    """
    *candidates, full_precision = (
        format_string(f"%.{decimals}E", number) for decimals in (5, 6, 7, 8)
    )
    scientific = coalesce(
        *(when(text.cast("float") == number, text) for text in candidates),
        full_precision,
    )
    trimmed = regexp_replace(scientific, r"(\.\d+?)0*E\+?(-?)0?", "$1E$2")
    is_extreme = F.abs(number).between(1e7, 1e39) | F.abs(number).between(1e-37, 1e-4)
    return when(is_extreme, trimmed).otherwise(number.cast("string"))


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp `number` to the given range as a double. NaN becomes `max_value` and null becomes `min_value`."""
    return least(greatest(number, lit(float(min_value))), lit(float(max_value)))
