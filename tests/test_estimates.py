"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter

from pyspark.sql.functions import expr, lit

from tests.comparing import to_sorted_tuples, run_sql
from tests.samples import FEBRUARY, JANUARY
from tripmart.analytics import estimates, queries
from tripmart.operators import bloom


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT
            coalesce(strftime(month, '%Y-%m'), 'all') AS period, count(*) AS trips, count(DISTINCT trip_key) AS keys,
            count(DISTINCT pickup_location_id || '>' || dropoff_location_id) AS routes
        FROM (${facts}) GROUP BY ROLLUP (month)
    """
    actual = to_sorted_tuples(queries.approx_distinct_trips(spark, data_dir))
    for approx_row, exact_row in zip(
        actual, to_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[2:], exact_row[2:])
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = "SELECT pickup_location_id, list(total_amount) FROM (${facts}) WHERE NOT isnan(total_amount) GROUP BY ALL"
    totals_by_zone = dict(zip(*run_sql(data_dir, exact_sql).to_pydict().values()))
    actual = to_sorted_tuples(queries.approx_fare_quantiles(spark, data_dir))
    assert {zone: trip_count for zone, trip_count, *_ in actual} == {
        zone: len(values) for zone, values in totals_by_zone.items()
    }
    for zone, trip_count, *quantile_estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            assert estimate in totals_by_zone[zone]
            assert (
                sum(value < estimate for value in totals_by_zone[zone])
                <= (quantile + 0.005) * trip_count + 1
            )
            assert (
                sum(value <= estimate for value in totals_by_zone[zone])
                >= (quantile - 0.005) * trip_count - 1
            )


def assert_heavy_items(actual: list[tuple], exact_counts: Counter) -> None:
    estimated_counts = {row[:3]: row[3] for row in actual}
    error_bound = 0.0002 * exact_counts.total()
    assert {
        item for item, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimated_counts.keys()
    assert all(
        exact_counts[item] >= error_bound
        and abs(estimate - exact_counts[item]) <= error_bound
        for item, estimate in estimated_counts.items()
    )


def test_finds_all_heavy_hitter_routes(spark, data_dir):
    routes_sql = """
        SELECT pickup_location_id, dropoff_location_id, ${time_range} AS slot
        FROM (${facts}) WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    """
    exact_counts = Counter(to_sorted_tuples(run_sql(data_dir, routes_sql)))
    assert_heavy_items(
        to_sorted_tuples(queries.approx_heavy_routes(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_routes_far_outnumber_counters(spark):
    facts_df = spark.range(400_000, numPartitions=5).selectExpr(
        "int(if(id % 4 = 0, sqrt(id) / 2, id)) AS pickup_location_id",
        "-1 AS dropoff_location_id",
        "timestamp_seconds(0) AS pickup_datetime",
    )
    exact_counts = Counter(
        (int(row_id**0.5 / 2) if row_id % 4 == 0 else row_id, -1, "0 - 2")
        for row_id in range(400_000)
    )
    assert_heavy_items(
        to_sorted_tuples(estimates.find_heavy_hitter_routes(facts_df)), exact_counts
    )


def test_reissue_key_screening_has_no_false_negatives(spark, data_dir):
    exact_sql = "SELECT DISTINCT trip_key, trip_key IN (SELECT trip_key FROM (${facts})) AS loaded FROM (${reissued_facts})"
    is_loaded_by_key = dict(to_sorted_tuples(run_sql(data_dir, exact_sql)))
    actual = to_sorted_tuples(queries.screen_reissue_keys(spark, data_dir))
    assert [key for key, _ in actual] == list(is_loaded_by_key)
    assert all(might_contain for key, might_contain in actual if is_loaded_by_key[key])
    false_positive_flags = [
        might_contain for key, might_contain in actual if not is_loaded_by_key[key]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_with_a_low_false_positive_rate(spark, lake):
    keys_df = spark.range(100_000).select(
        "id", lit(JANUARY).alias("month"), expr("sha2(string(id), 256) AS key")
    )
    filter_table = lake.monthly_table(
        "test/filter", bloom.BLOOM_FILTER_SCHEMA, ["word_no"]
    )
    assert (
        filter_table.replace(
            bloom.build_bloom_filter(keys_df.filter("id < 50000"), "key")
        ).size_bytes
        < 4 * 50_000
    )

    probed_df = bloom.probe_bloom_filter(keys_df, "key", filter_table.read(), "maybe")
    true_positives, false_positives = probed_df.selectExpr(
        "count_if(maybe AND id < 50000)", "count_if(maybe AND id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 500
    other_month_df = keys_df.withColumn("month", lit(FEBRUARY))
    assert (
        bloom.probe_bloom_filter(other_month_df, "key", filter_table.read(), "maybe")
        .filter("NOT maybe")
        .count()
        == 100_000
    )
