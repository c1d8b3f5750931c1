"""Array expressions that Spark lacks, composed from its built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    floor,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it repeatedly or inside nested lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Doubling the stride at each step (a Hillis-Steele scan) is O(n log n), whereas appending each element is O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = least(F.pow(2, step).cast("int"), size(acc))
        shifted = concat(
            array_repeat(lit(0), stride), F.slice(acc, 1, size(acc) - stride)
        )
        return zip_with(acc, shifted, combine)

    return let(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        ),
    )
