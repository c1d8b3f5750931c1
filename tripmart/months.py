"""Month key helpers. Trip data is delivered, stored and reprocessed by calendar month, keyed as `YYYY-MM-01`."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

# The months to process; None means all months.
Months = Sequence[date] | None


def parse_month(key: str) -> date:
    """Parse a month key into a date. Raise `ValueError` if the key is empty or malformed."""
    if not isinstance(key, str) or not re.fullmatch(
        r"[0-9]{4}-(0[1-9]|1[0-2])-01", key
    ):
        raise ValueError(f"A month key must look like YYYY-MM-01, got {key!r}")
    return date.fromisoformat(key)


def parse_months(keys: Iterable[str] | None) -> Months:
    """Parse month keys into sorted, deduplicated dates. Return None (all months) if `keys` is None."""
    if keys is None:
        return None
    months = sorted({parse_month(key) for key in keys})
    if not months:
        raise ValueError("At least one month key is needed")
    return months


def month_range(start_key: str | None, end_key: str | None) -> Months:
    """Return the months from `start_key` to `end_key` inclusive, or None (all months) if neither is given."""
    if start_key is None and end_key is None:
        return None
    start, end = (
        12 * month.year + month.month - 1
        for month in map(parse_month, (start_key, end_key))
    )
    if start > end:
        raise ValueError(
            f"The first month {start_key} lies after the last month {end_key}"
        )
    return [
        date(month_index // 12, month_index % 12 + 1, 1)
        for month_index in range(start, end + 1)
    ]


def filter_months(df: DataFrame, months: Months, column: str = "month") -> DataFrame:
    """Filter `df` to the given months, or return it unchanged if `months` is None."""
    return df if months is None else df.filter(df[column].isin(list(months)))


def lookup_by_month(values_by_month: Mapping[date, str | int]) -> Column:
    """Return a column that looks up each row's `month` in `values_by_month`."""
    return create_map(
        *(lit(item) for entry in values_by_month.items() for item in entry)
    )[col("month")]


def collect_distinct_months(df: DataFrame, column: str = "month") -> list[date]:
    """Collect the distinct months in ascending order. The result size is bounded by the calendar, not the row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
