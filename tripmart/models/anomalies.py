"""Anomaly scoring for trips, based on robust z-scores within peer groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    log1p,
    rint,
    signum,
    sqrt,
    when,
    xxhash64,
)

from tripmart.functions.numbers import is_finite
from tripmart.functions.times import hour_of_day
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import AMOUNT_COLUMNS, ROUTE_COLUMNS
from tripmart.workspace import materialize

OUTPUT_COLUMNS = (
    "trip_key",
    "pickup_datetime",
    *ROUTE_COLUMNS,
    "trip_distance",
    "trip_duration",
    "fare_amount",
    "total_amount",
)

# Signals are log-transformed floats, so this width gives at most a few thousand bins regardless of the trip count.
_BIN_WIDTH = 0.02
_IQR_PER_STDDEV = 1.349

# Prior strengths in trips, for shrinking a group's centre to the coarser level's and its scale to the minimum spread.
_CENTRE_PRIOR_TRIPS = 1
_SCALE_PRIOR_TRIPS = 20


@dataclass(frozen=True, eq=False)
class _AnomalySignal:
    """A metric compared within peer groups. `peers` holds the group keys, coarse to fine; `least_spread` is the scale floor."""

    value: Column
    peers: Sequence[Column]
    least_spread: float


def _anomaly_signals() -> dict[str, _AnomalySignal]:
    log_distance = log1p("trip_distance")
    minutes = col("trip_duration")
    distance_bucket = rint(log_distance * 4)
    hour_bucket = floor(hour_of_day("pickup_datetime") / 3)
    itemized_total = sum(
        col(name).cast("double") for name in AMOUNT_COLUMNS if name != "total_amount"
    )
    return {
        "distance_for_route": _AnomalySignal(
            log_distance,
            [*map(xxhash64, ROUTE_COLUMNS), xxhash64(*ROUTE_COLUMNS)],
            0.15,
        ),
        "duration_for_distance": _AnomalySignal(
            signum(minutes) * log1p(F.abs(minutes)),
            [xxhash64(distance_bucket, hour_bucket)],
            0.2,
        ),
        "fare_for_distance": _AnomalySignal(
            log1p("fare_amount"), [xxhash64(distance_bucket, "ratecode")], 0.12
        ),
        "tip_for_fare": _AnomalySignal(
            log1p(expr("tip_amount / (fare_amount + 1)")),
            [xxhash64("payment_type")],
            0.15,
        ),
        "total_for_charges": _AnomalySignal(
            log1p("total_amount") - log1p(itemized_total), [xxhash64("vendor")], 0.1
        ),
    }


def score_anomalies(facts: DataFrame) -> DataFrame:
    """Return one row per trip with its `anomaly_score`, `main_reason` (the strongest signal) and `not_finite` flag.

    Each signal is converted to a robust z-score within the trip's peer group. Using the median and IQR keeps outliers
    from masking each other. The score is the L2 norm of the z-scores: about 2 for a typical trip, while above 6
    warrants review. A NaN or infinite signal does not contribute to the score. It becomes the main reason and sets
    `not_finite`, which also warrants review.
    """
    signals = _anomaly_signals()
    groupings = {
        f"{name}_{level}": (name, peer_key)
        for name, signal in signals.items()
        for level, peer_key in enumerate(signal.peers)
    }
    signals_df = materialize(
        facts.select(
            *OUTPUT_COLUMNS,
            *(
                when(is_finite(signal.value), signal.value).alias(name)
                for name, signal in signals.items()
            ),
            *(
                peer_key.alias(grouping)
                for grouping, (_, peer_key) in groupings.items()
            ),
        )
    )
    stack_args = ", ".join(
        f"'{grouping}', {grouping}, {name}" for grouping, (name, _) in groupings.items()
    )
    histogram = materialize(
        signals_df.selectExpr(
            f"stack({len(groupings)}, {stack_args}) AS (grouped_by, peers, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(
            "grouped_by",
            "peers",
            (rint(col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value"),
        )
        .agg(count("*").alias("trips"))
    )
    quartiles = expr("percentile(value, array(0.25, 0.5, 0.75), trips)")
    robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    aggregations = (
        quartiles[1].alias("median"),
        robust_stddev.alias("spread"),
        F.sum("trips").alias("trips"),
    )
    global_stats = {
        row.grouped_by: row[1:3]
        for row in histogram.groupBy("grouped_by").agg(*aggregations).collect()
    }
    peer_stats = broadcast_if_small(
        histogram.groupBy("grouped_by", "peers").agg(*aggregations)
    )

    for name, signal in signals.items():
        centre, scale = global_stats.get(f"{name}_0", (0.0, 0.0))
        signals_df = signals_df.withColumns(
            {"centre": lit(centre), "scale": lit(scale)}
        )
        for grouping in (f"{name}_{level}" for level in range(len(signal.peers))):
            level_stats = peer_stats.filter(
                col("grouped_by") == grouping
            ).withColumnRenamed("peers", grouping)
            joined = signals_df.join(level_stats, grouping, "left").withColumns(
                _shrinkage_estimates(signal.least_spread)
            )
            signals_df = joined.drop(*level_stats.columns)
        signals_df = signals_df.withColumn(
            name, F.abs(col(name) - col("centre")) / col("scale")
        )

    score = sqrt(sum(coalesce(name, lit(0)) ** 2 for name in signals))
    signal_structs = (
        expr(f"struct({name} IS NULL AS lost, {name} AS size, '{name}' AS name)")
        for name in signals
    )
    top_signal = greatest(*signal_structs)
    return signals_df.select(
        *OUTPUT_COLUMNS,
        score.alias("anomaly_score"),
        top_signal["name"].alias("main_reason"),
        top_signal["lost"].alias("not_finite"),
    )


def _shrinkage_estimates(min_spread: float) -> dict[str, Column]:
    """Blend the coarser level's `centre` and `scale` with the group's own statistics, weighted by its `trips` count.

    The coarser level's uncertainty carries into the scale with the same weight that its centre gets.
    """
    trip_count = col("trips")
    prior_weight = _CENTRE_PRIOR_TRIPS / (trip_count + _CENTRE_PRIOR_TRIPS)
    excess_spread = (
        greatest(col("spread") - min_spread, lit(0))
        * trip_count
        / (trip_count + _SCALE_PRIOR_TRIPS)
    )
    return {
        "centre": col("median") + prior_weight * (col("centre") - col("median")),
        "scale": hypot(min_spread + excess_spread, prior_weight * col("scale")),
    }
