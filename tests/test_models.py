"""Tests for model accuracy on a holdout month and for model invariants."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.comparing import assert_same_rows, to_arrow_table, to_sorted_tuples, run_sql
from tests.samples import APRIL, make_facts_df, make_trip
from tripmart.models import anomalies, clusters, forecast, predictors, queries, tariff
from tripmart.operators.zones import build_location_lookup, with_straight_miles
from tripmart.plans import datasets

TRAINING_SQL = "FROM (${facts}) WHERE month < '2024-04-01'"
HOLDOUT_SQL = "FROM (${facts}) WHERE month >= '2024-04-01'"
RAW_TRIPS_SQL = "FROM (SELECT DISTINCT * FROM raw_trips)"

SCORED_ROWS_SQL = {
    queries.predict_trip_duration: f"SELECT trip_key, trip_duration {HOLDOUT_SQL}",
    queries.predict_upfront_fare: f"SELECT trip_key, fare_amount {HOLDOUT_SQL}",
    queries.classify_tipped_trips: f"""
        SELECT trip_key, tip_amount > 0 AS tipped {HOLDOUT_SQL} AND payment_type = 'Credit card'
    """,
    queries.impute_missing_ratecodes: f"""
        SELECT file_month, tpep_pickup_datetime, pulocationid, dolocationid, ratecodeid {RAW_TRIPS_SQL}
        WHERE ratecodeid IS NULL OR ratecodeid BETWEEN 1 AND 6 AND file_month >= '2024-04-01'
    """,
    queries.forecast_zone_demand: f"""
        SELECT pickup_location_id, hour_start, coalesce(trips, 0) AS trips
        FROM (
            SELECT *, unnest(range(TIMESTAMP '2024-04-01', '2024-05-01', INTERVAL 1 HOUR)) AS hour_start
            FROM (SELECT DISTINCT pickup_location_id {TRAINING_SQL} AND pickup_location_id IS NOT NULL)
        ) LEFT JOIN (${{hourly_counts}}) USING (pickup_location_id, hour_start)
    """,
}


def run_and_validate_predictions(spark, data_dir, job) -> pd.DataFrame:
    """Run a job and return its result, asserting it scores exactly the expected rows with finite, non-negative values."""
    result = to_arrow_table(job(spark, data_dir))
    assert_same_rows(
        result.drop_columns(result.column_names[-1]),
        run_sql(data_dir, SCORED_ROWS_SQL[job]),
    )
    predictions = result.columns[-1].to_numpy()
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
    return result.to_pandas()


@pytest.mark.parametrize(
    "job, share",
    [(queries.predict_trip_duration, 0.65), (queries.predict_upfront_fare, 0.6)],
    ids=["duration", "fare"],
)
def test_regressions_beat_median_baseline(spark, city_dir, job, share):
    result = run_and_validate_predictions(spark, city_dir, job)
    _, actual, predicted = (result[name] for name in result)
    ((median,),) = to_sorted_tuples(
        run_sql(city_dir, f"SELECT median({actual.name}) {TRAINING_SQL}")
    )
    error_ratio = (actual - predicted).abs().median() / (actual - median).abs().median()
    assert error_ratio <= share


def test_tip_classifier_meets_auc_threshold(spark, city_dir):
    result = run_and_validate_predictions(
        spark, city_dir, queries.classify_tipped_trips
    )
    num_tipped = result.tipped.sum()
    auc = (
        result.tip_probability.rank()[result.tipped].mean() - (num_tipped + 1) / 2
    ) / (len(result) - num_tipped)
    assert auc >= 0.7 and result.tip_probability.max() <= 1


def test_imputed_ratecodes_beat_majority_class_baseline(spark, city_dir):
    result = run_and_validate_predictions(
        spark, city_dir, queries.impute_missing_ratecodes
    )
    labeled = result.dropna(subset="ratecodeid")
    assert result.predicted_ratecodeid.between(1, 6).all()
    error_ratio = (labeled.ratecodeid != labeled.predicted_ratecodeid).sum() / (
        labeled.ratecodeid != 1
    ).sum()
    assert error_ratio <= 0.6


def test_forecast_beats_zone_mean_baseline(spark, busy_city_dir):
    result = run_and_validate_predictions(
        spark, busy_city_dir, queries.forecast_zone_demand
    )
    hours_sql = f"SELECT 24 * sum(day(last_day(month))) FROM (SELECT DISTINCT month {TRAINING_SQL})"
    hourly_means_sql = f"SELECT pickup_location_id, count(*) / ({hours_sql}) AS mean {TRAINING_SQL} GROUP BY 1"
    mean_by_zone = dict(to_sorted_tuples(run_sql(busy_city_dir, hourly_means_sql)))
    baseline = result.pickup_location_id.map(mean_by_zone)
    error_ratio = ((result.trips - result.predicted_trips) ** 2).sum() / (
        (result.trips - baseline) ** 2
    ).sum()
    assert error_ratio <= 0.85


def test_forecast_captures_weekly_seasonality(spark):
    monday_trips = [
        make_trip(datetime(2024, 2, 5, 8) + timedelta(weeks=week)) for week in range(8)
    ]
    nonzero_df = forecast.forecast_demand(
        make_facts_df(spark, *monday_trips), APRIL
    ).where("predicted_trips > 0")
    assert to_sorted_tuples(nonzero_df) == [
        (1, datetime(2024, 4, day, 8), 0, pytest.approx(1))
        for day in (1, 8, 15, 22, 29)
    ]


@pytest.mark.parametrize("job", SCORED_ROWS_SQL, ids=lambda job: job.__name__)
def test_edge_cases_are_scored_without_holdout_leakage(
    spark, awkward_dir, tmp_path, job
):
    tables = samples.make_edge_case_tables()
    outlier_values = dict(fare_amount=400.0, tip_amount=0.0, ratecodeid=5)
    tables["raw_trips"] += [
        make_trip(datetime(2024, 4, 9, 9, 9, 9, microsecond), 170, **outlier_values)
        for microsecond in range(300)
    ]
    before = run_and_validate_predictions(spark, awkward_dir, job)
    after = run_and_validate_predictions(
        spark, samples.write_inputs(tmp_path, **tables), job
    )
    distances = np.abs(
        before.iloc[:, -1].unique()[:, None] - after.iloc[:, -1].unique()
    )
    assert distances.min(axis=1).max() < 1e-6


@pytest.mark.parametrize(
    "history", [[], [make_trip(tip_amount=0.0)]], ids=["no_trip", "one_trip"]
)
@pytest.mark.parametrize("job", SCORED_ROWS_SQL, ids=lambda job: job.__name__)
def test_predicts_with_empty_or_minimal_training_data(spark, tmp_path, job, history):
    run_and_validate_predictions(
        spark,
        samples.write_inputs(
            tmp_path, raw_trips=[*history, make_trip("2024-04-09", pulocationid=None)]
        ),
        job,
    )


def assert_k_means(spark, data_dir) -> float:
    """Validate the zone clusters and return the ratio of within-cluster to total sum of squares, weighted by trips."""
    pickups_sql = "SELECT pickup_location_id AS zone, hour(pickup_datetime) AS hour FROM (${facts}) WHERE zone IS NOT NULL"
    counts = (
        run_sql(data_dir, pickups_sql)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    zones, trips, labels = map(
        np.array, zip(*to_sorted_tuples(queries.cluster_zone_profiles(spark, data_dir)))
    )
    assert list(zones) == list(counts.index) and list(trips) == list(counts.sum(axis=1))

    profiles = counts.to_numpy() / trips[:, None]
    cluster_ids = np.unique(labels)
    assert len(cluster_ids) == 4 and all(
        cluster_id == zones[labels == cluster_id].min() for cluster_id in cluster_ids
    )
    centroids = np.array(
        [
            np.average(profiles[labels == cluster_id], 0, trips[labels == cluster_id])
            for cluster_id in cluster_ids
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[labels[:, None] == cluster_ids]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    return (
        trips
        @ assigned_distances
        / (trips @ ((profiles - np.average(profiles, 0, trips)) ** 2).sum(axis=1))
    )


def test_zones_are_assigned_to_nearest_centroid(spark, awkward_dir):
    assert_k_means(spark, awkward_dir)


def test_clusters_explain_most_of_the_variance(spark, busy_city_dir):
    unexplained_ratio = assert_k_means(spark, busy_city_dir)
    assert unexplained_ratio <= 0.35


def test_identical_profiles_share_a_cluster(spark):
    pickups = [(1, 8), (2, 8), (2, 8), (3, 20), (4, 20), (5, 8)]
    trips = (
        make_trip(datetime(2024, 1, 5, hour, minute), pulocationid=zone)
        for minute, (zone, hour) in enumerate(pickups)
    )
    clusters_df = clusters.cluster_profiles(
        clusters.build_zone_profiles(make_facts_df(spark, *trips))
    )
    assert [label for _, _, label in to_sorted_tuples(clusters_df)] == [1, 1, 3, 3, 1]


def test_tariff_fit_recovers_exact_coefficients_and_is_null_when_underdetermined(spark):
    def make_metered_trip(month, miles, minutes):
        return make_trip(
            datetime(2024, month, 5),
            minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )

    trips = [
        make_metered_trip(1, miles, minutes)
        for miles, minutes in ((1, 4), (2, 15), (8, 20), (3, 9))
    ]
    collinear = [make_metered_trip(2, miles, 3 * miles + 1) for miles in (1, 2, 7)]
    fits = [
        row[1:]
        for row in to_sorted_tuples(
            tariff.fit_monthly_tariffs(
                make_facts_df(spark, *trips, *collinear, make_metered_trip(3, 1, 1))
            )
        )
    ]
    assert fits == [
        pytest.approx((4, 3, 2.5, 0.5, 0), abs=1e-6),
        (3, *[None] * 4),
        (1, *[None] * 4),
    ]


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(0)

    def make_random_trip(
        minutes=None, miles=None, fare=None, tip=2.0, unitemized_amount=0.0
    ):
        miles = miles or rng.uniform(2.5, 3.5)
        fare = fare or 3 + 3 * miles
        pickup_time = datetime(2024, 1, 5) + timedelta(minutes=rng.randrange(20000))
        charges = dict(
            fare_amount=fare,
            tip_amount=tip,
            total_amount=fare + tip + unitemized_amount,
        )
        return make_trip(
            pickup_time, minutes or rng.uniform(10, 15), trip_distance=miles, **charges
        )

    anomaly_by_reason = {
        "duration_for_distance": make_random_trip(minutes=1400),
        "distance_for_route": make_random_trip(miles=9000, fare=12),
        "fare_for_distance": make_random_trip(fare=400),
        "tip_for_fare": make_random_trip(tip=150),
        "total_for_charges": make_random_trip(unitemized_amount=300),
    }
    scored_df = anomalies.score_anomalies(
        make_facts_df(
            spark,
            *(make_random_trip() for _ in range(300)),
            *anomaly_by_reason.values(),
        )
    )
    flagged = to_sorted_tuples(
        scored_df.where("anomaly_score > 6").select("main_reason", "pickup_datetime")
    )
    assert flagged == sorted(
        (reason, row["tpep_pickup_datetime"])
        for reason, row in anomaly_by_reason.items()
    )


def test_sparse_route_outliers_and_nan_are_flagged_in_score_order(spark):
    rng = random.Random(0)
    routes = [(rng.randrange(1, 9), rng.randrange(1, 9)) for _ in range(400)]
    normal_trips = [
        make_trip(
            minutes=10 + i / 60,
            pulocationid=a,
            dolocationid=b,
            trip_distance=1.0 + abs(a - b),
        )
        for i, (a, b) in enumerate(routes)
    ]
    outlier_miles_by_zone = {20: 60.0, 21: 1e20, 22: 1e30}
    sparse_route_trips = [
        make_trip(dolocationid=zone, trip_distance=miles)
        for zone, outlier_miles in outlier_miles_by_zone.items()
        for miles in (2.0, 2.1, outlier_miles)
    ]
    scored_df = anomalies.score_anomalies(
        make_facts_df(
            spark,
            *normal_trips,
            *sparse_route_trips,
            make_trip(trip_distance=2.5, total_amount=math.nan),
        )
    )
    flagged_df = scored_df.where("anomaly_score > 6 OR not_finite").orderBy(
        "anomaly_score"
    )
    assert list(
        map(
            tuple,
            flagged_df.select(
                "dropoff_location_id", "main_reason", "not_finite"
            ).collect(),
        )
    ) == [
        (2, "total_for_charges", True),
        *((zone, "distance_for_route", False) for zone in (20, 21, 22)),
    ]


@pytest.mark.parametrize(
    "kind",
    [
        predictors.duration_predictor,
        predictors.fare_predictor,
        predictors.tip_predictor,
    ],
)
def test_training_converges_before_max_iterations(spark, city_dir, kind):
    trips_df = with_straight_miles(
        datasets.read_facts(spark, city_dir),
        build_location_lookup(datasets.dimension(spark, city_dir)),
    )
    model = kind().fit(trips_df).stages[-1]
    *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert (
        model.summary.totalIterations < model.getMaxIter()
        and previous_loss - final_loss < 1e-5 * final_loss
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    result = to_arrow_table(queries.score_trip_anomalies(spark, data_dir))
    assert_same_rows(
        result.select(["trip_key"]),
        run_sql(data_dir, "SELECT trip_key FROM (${facts})"),
    )
    assert np.isfinite(result["anomaly_score"].to_numpy()).all()
