"""Trip-level column expressions: code labels, duration and surrogate key."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    sha2,
    try_element_at,
    unix_seconds,
    when,
)

from tripmart.functions.numbers import shortest_float_text
from tripmart.functions.times import to_utc_wall_clock

# Valid codes in the trip files, mapped to their published labels.
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
RATES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENTS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

STANDARD_RATE = RATES[1]
CARD_PAYMENT = PAYMENTS[1]
UNKNOWN_PAYMENT_CODE = 5


def is_known_code(code: Column, labels: Mapping[int, str]) -> Column:
    """Return whether a code is in `labels`, or null for a null code."""
    return code.isin(*labels)


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Look up the label for a code. Null and unknown codes yield null."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def normalize_payment_code(code: Column) -> Column:
    """Replace invalid payment codes with the `Unknown` code, preserving nulls."""
    return when(~is_known_code(code, PAYMENTS), UNKNOWN_PAYMENT_CODE).otherwise(code)


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Return the minutes between two timestamps, each truncated to seconds. Negative if dropoff precedes pickup."""
    return (unix_seconds(dropoff) - unix_seconds(pickup)) / 60


def trip_key() -> Column:
    """Return the surrogate key of a fact row: a hex SHA-256 of seven fact columns, skipping nulls.

    Distance, rate, payment and the itemized charges are excluded, so distinct fact rows may share a key.
    """
    natural_key = concat_ws(
        "||",
        "vendor",
        to_utc_wall_clock("pickup_datetime").cast("string"),
        col("pickup_location_id").cast("string"),
        to_utc_wall_clock("dropoff_datetime").cast("string"),
        col("dropoff_location_id").cast("string"),
        col("passenger_count").cast("string"),
        shortest_float_text(col("total_amount")),
    )
    # The hash is never null. Marking it non-nullable stops Catalyst recomputing it at the scan for every join on it.
    return coalesce(sha2(natural_key, 256), lit(""))
