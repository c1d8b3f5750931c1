"""Queries that train and apply the models on an input folder. Months from `holdout_month` on are never trained on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tripmart.functions.trips import CARD_PAYMENT
from tripmart.models import (
    anomalies,
    clusters,
    forecast,
    predictors,
    ratecodes,
    store,
    tariff,
)
from tripmart.models.predictors import HASH_WIDTH, MeterLimits, Predictor
from tripmart.months import parse_month
from tripmart.operators.trips import dedup_rows, passes
from tripmart.operators.zones import build_location_lookup, with_straight_miles
from tripmart.plans.datasets import dimension, read_facts
from tripmart.sources.inputs import read_input
from tripmart.workspace import (
    materialize_and_clean_up,
    resolve_output_folder,
    temporary_scratch,
)

HOLDOUT_MONTH = "2024-04-01"


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_month: str = HOLDOUT_MONTH,
    hash_width: int = HASH_WIDTH,
    max_miles: int = MeterLimits.miles,
    max_minutes: int = MeterLimits.minutes,
) -> DataFrame:
    """Train a trip duration model on past months, save it, and score the holdout trips.

    Trips longer than `max_minutes` are excluded from training, and distances above `max_miles` are treated as missing.
    """
    predictor = predictors.duration_predictor(
        MeterLimits(miles=max_miles, minutes=max_minutes)
    )
    trips = read_facts(spark, data_dir)
    scored = _train_and_score(
        predictor, trips, "predicted_minutes", holdout_month, hash_width, out_dir
    )
    return scored.select("trip_key", "trip_duration", "predicted_minutes")


def predict_upfront_fare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_month: str = HOLDOUT_MONTH,
    hash_width: int = HASH_WIDTH,
    max_fare: int = MeterLimits.fare,
) -> DataFrame:
    """Train an upfront fare model on zones, time and rate code, save it, and score the holdout trips.

    Fares above `max_fare` are excluded from training.
    """
    predictor = predictors.fare_predictor(MeterLimits(fare=max_fare))
    trips = with_straight_miles(
        read_facts(spark, data_dir), build_location_lookup(dimension(spark, data_dir))
    )
    scored = _train_and_score(
        predictor, trips, "predicted_fare", holdout_month, hash_width, out_dir
    )
    return scored.select("trip_key", "fare_amount", "predicted_fare")


def classify_tipped_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_month: str = HOLDOUT_MONTH,
    hash_width: int = HASH_WIDTH,
    max_miles: int = MeterLimits.miles,
    max_fare: int = MeterLimits.fare,
) -> DataFrame:
    """Train a tip classifier, save it, and score the holdout trips. Card payments only, as cash tips are not recorded.

    Distances are capped at `max_miles` and fares at `max_fare`.
    """
    predictor = predictors.tip_predictor(MeterLimits(miles=max_miles, fare=max_fare))
    trips = read_facts(spark, data_dir).filter(col("payment_type") == CARD_PAYMENT)
    scored = _train_and_score(
        predictor, trips, "tip_probability", holdout_month, hash_width, out_dir
    )
    return scored.selectExpr("trip_key", "tip_amount > 0 AS tipped", "tip_probability")


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, *, holdout_month: str = HOLDOUT_MONTH
) -> DataFrame:
    """Forecast each zone's hourly pickups in the holdout month from earlier months, alongside the actual counts."""
    return forecast.forecast_demand(
        read_facts(spark, data_dir), parse_month(holdout_month)
    )


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, *, cluster_count: int = 4
) -> DataFrame:
    """Cluster zones by their hourly pickup distribution."""
    return clusters.cluster_profiles(
        clusters.build_zone_profiles(read_facts(spark, data_dir)), cluster_count
    )


def impute_missing_ratecodes(
    spark: SparkSession, data_dir: str, *, holdout_month: str = HOLDOUT_MONTH
) -> DataFrame:
    """Impute missing rate codes in raw trips. Holdout trips with a valid code are also scored, to evaluate accuracy."""
    raw_trips = dedup_rows(read_input(spark, data_dir, "raw_trips"))
    is_holdout = col("file_month") >= parse_month(holdout_month)
    training_trips = raw_trips.filter(passes("ratecodeid") & ~is_holdout)
    trips_to_score = raw_trips.filter(
        isnull("ratecodeid") | (passes("ratecodeid") & is_holdout)
    )
    output_columns = (
        "file_month",
        "tpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        "predicted_ratecodeid",
    )
    return ratecodes.predict_ratecodes(training_trips, trips_to_score).select(
        *output_columns
    )


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's meter tariff from the trips: base fare, price per mile and price per minute."""
    return tariff.fit_monthly_tariffs(read_facts(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every trip from its route, time, distance, duration and charges."""
    return materialize_and_clean_up(
        spark, lambda: anomalies.score_anomalies(read_facts(spark, data_dir))
    )


def _train_and_score(
    predictor: Predictor,
    trips: DataFrame,
    output_column: str,
    holdout_month: str,
    hash_width: int,
    out_dir: str | None,
) -> DataFrame:
    """Train and save a model, then reload it from `models/<output_column>` to score the holdout as a later job would."""
    is_holdout = col("month") >= parse_month(holdout_month)
    model_dir = (
        f"{resolve_output_folder(trips.sparkSession, out_dir)}/models/{output_column}"
    )
    with temporary_scratch(trips.sparkSession):
        store.save_model_version(
            predictor.fit(trips.filter(~is_holdout), hash_width), model_dir
        )
    return predictor.score(
        store.load_latest_model(trips.sparkSession, model_dir),
        trips.filter(is_holdout),
        output_column,
    )
