"""Tests for audit and analytics jobs against hand-computed results. The default sample trip costs 10.50."""

import math
from datetime import date, datetime

import pytest

from tests import samples
from tests.comparing import to_sorted_tuples
from tests.samples import APRIL, FEBRUARY, JANUARY, make_trip
from tripmart.jobs import JOBS
from tripmart.schemas import TRIP_COLUMNS, TRIP_CSV_LINES_SCHEMA
from tripmart.sources.trip_csv import parse_trip_lines


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, *trips, **tables: JOBS[job_name](
        spark, samples.write_inputs(tmp_path, raw_trips=trips, **tables)
    )


def test_duplicated_refund_reverses_only_one_trip(run):
    refund = make_trip(total_amount=-10.5)
    unmatched_refund = make_trip(minutes=7, total_amount=-10.5)
    charges = (
        make_trip(),
        make_trip(trip_distance=3.0),
        make_trip(minutes=5, total_amount=20.0),
    )
    result_df = run(
        "net_revenue_after_reversals",
        *charges,
        refund,
        refund | {"file_month": FEBRUARY},
        unmatched_refund,
    )
    assert to_sorted_tuples(result_df) == [(JANUARY, 3, 41.0, 1, 30.5)]


def test_back_to_back_trips_do_not_overlap_and_peak_can_be_at_midnight(run):
    morning_trips = (
        make_trip("2024-01-05 10:00"),
        make_trip("2024-01-05 10:10"),
        make_trip("2024-01-05 10:05", minutes=-3),
    )
    night_trips = (
        make_trip("2024-01-05 23:50", minutes=30),
        make_trip("2024-01-05 23:55", minutes=10),
        make_trip("2024-01-08 23:50"),
    )
    assert to_sorted_tuples(
        run("peak_concurrent_trips", *morning_trips, *night_trips)
    ) == [
        (date(2024, 1, 5), 2, datetime(2024, 1, 5, 23, 55)),
        (date(2024, 1, 6), 2, datetime(2024, 1, 6)),
        (date(2024, 1, 8), 1, datetime(2024, 1, 8, 23, 50)),
    ]


def test_revenue_cube_distinguishes_null_payment_type_from_subtotal(run):
    cube_df = run(
        "revenue_cube", make_trip(), make_trip(payment_type=None), make_trip(minutes=5)
    )
    assert cube_df.count() == 8 * 2 + 8
    assert to_sorted_tuples(
        cube_df.filter("level >= 14").drop("month", "vendor", "ratecode")
    ) == [
        (14, "Credit card", 2, 2, 21.0, 3.0),
        (14, None, 1, 1, 10.5, 1.5),
        (15, None, 3, 2, 31.5, 4.5),
    ]


def test_reissue_changes_diffs_each_version_against_previous(run):
    unchanged, updated, removed, added = (
        make_trip(minutes=minutes) for minutes in (1, 2, 3, 4)
    )
    second_issue = [
        row | {"issue_no": 2}
        for row in (unchanged, updated, updated | {"trip_distance": 9.0}, added)
    ]
    changes_df = run(
        "reissue_changes",
        unchanged,
        updated,
        removed,
        reissued_trips=[*second_issue, make_trip(issue_no=5, vendorid=0)],
    )
    assert to_sorted_tuples(changes_df.drop("month", "trip_key")) == [
        *((2, "added", 0, 1), (2, "changed", 1, 2), (2, "removed", 1, 0)),
        *((5, "removed", 1, 0), (5, "removed", 1, 0), (5, "removed", 2, 0)),
    ]


def test_out_of_month_audit_counts_cross_month_trips_as_lost_but_not_resent_trips(run):
    resent_trips = [
        make_trip(file_month=FEBRUARY, trip_distance=miles) for miles in (2.0, 2.0, 3.0)
    ]
    lost_trips = make_trip("2024-01-31 23:55"), make_trip(
        minutes=3, file_month=FEBRUARY
    )
    result_df = run(
        "out_of_month_trips",
        make_trip(),
        *resent_trips,
        *lost_trips,
        make_trip(file_month=APRIL, vendorid=0),
    )
    assert to_sorted_tuples(result_df) == [
        (JANUARY, JANUARY, 1, 1, 0, 1),
        (FEBRUARY, JANUARY, 3, 2, 1, 1),
    ]


def test_drift_is_max_distance_between_monthly_cdfs(run):
    january_trips = (make_trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0, 4.0))
    april_trips = (
        make_trip("2024-04-05", trip_distance=miles, total_amount=math.nan)
        for miles in (3.5, 5.0)
    )
    assert to_sorted_tuples(
        run("monthly_distribution_drift", *january_trips, *april_trips)
    ) == [
        (APRIL, "total_amount", JANUARY, 0, None),
        (APRIL, "trip_distance", JANUARY, 2, 0.75),
        (APRIL, "trip_duration", JANUARY, 2, 0.0),
    ]


def test_spike_baseline_uses_same_hour_of_previous_four_weeks(run):
    trip_counts = {
        "2024-01-05 10:00": 8,
        "2024-01-26 10:00": 4,
        "2024-02-02 10:00": 6,
        "2024-02-09 11:00": 2,
    }
    spikes_df = run(
        "zone_demand_spikes",
        *(
            make_trip(pickup, minutes)
            for pickup, count in trip_counts.items()
            for minutes in range(count)
        ),
    )
    assert to_sorted_tuples(spikes_df) == [
        (FEBRUARY, 1, 1, datetime(2024, 2, 9, 11), 2, 0.0, 2.0),
        (FEBRUARY, 2, 1, datetime(2024, 2, 2, 10), 6, 3.0, 1.5),
    ]


def test_row_counts_after_each_stage(run):
    lookup_rows = [
        samples.make_lookup_row(1),
        samples.make_lookup_row(1),
        samples.make_lookup_row(2, service_zone=None),
    ]
    shapes = [
        samples.shape(1, [samples.make_square_ring(0, 0, 2)], objectid=object_id)
        for object_id in (1, 2, 3)
    ]
    shapes.append(samples.shape(2, None, objectid=4))
    trips = (
        make_trip(),
        make_trip(),
        make_trip(pulocationid=None),
        make_trip(extra=-1.0),
    )
    counts_df = run(
        "stage_row_counts", *trips, zone_lookup=lookup_rows, zone_shapes=shapes
    )
    stages = ["input", "deduplicated", "null_checked", "in_range", "output"]
    assert to_sorted_tuples(
        counts_df.groupBy("dataset", "month").pivot("stage", stages).sum("row_count")
    ) == [
        ("trips", JANUARY, 4, 3, 3, 2, 2),
        ("zone_geometry", None, 4, 2, 1, None, 1),
        ("zones", None, 3, 2, 1, None, 1),
    ]


def test_features_with_unsupported_crs_are_audited_and_yield_no_vertices(
    spark, tmp_path, lake
):
    crs_cases = enumerate(["EPSG:4326", "epsg:4326", None], 1)
    shapes = [
        samples.shape(
            7, [samples.make_square_ring(0, 0, 2)], objectid=object_id, crs=crs
        )
        for object_id, crs in crs_cases
    ]
    vertices_df = JOBS["reproject_zone_polygons"](
        spark, samples.write_inputs(tmp_path, zone_shapes=shapes), lake.root
    )
    assert to_sorted_tuples(vertices_df.groupBy("objectid").count()) == [(1, 5)]
    unsupported_df = spark.read.parquet(f"{lake.root}/audit/unsupported_features")
    assert to_sorted_tuples(unsupported_df.select("objectid", "crs")) == [
        (2, "epsg:4326"),
        (3, None),
    ]


def test_short_and_long_csv_lines_parse_identically(spark):
    template = '1,2024-01-05 10:00:00,"2024-01-05 10:10:00",1.0,2.5,1,{},7,8,1,9,0,0,1.5,0,0,10.5,,1.25'
    lines = [
        template.format(flag) + ',"x,y"' * extra_fields
        for flag in ("N", '"N,""o"""', 'N"o')
        for extra_fields in (0, 1, 30_000)
    ]
    lines_df = samples.make_df(
        spark,
        [dict(file_path="yellow", line_no=2, line_text=line) for line in lines],
        TRIP_CSV_LINES_SCHEMA,
    )
    timestamps = datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 10, 10)
    expected = (
        1,
        *timestamps,
        1,
        2.5,
        1,
        "N",
        7,
        8,
        1,
        9,
        0,
        0,
        1.5,
        0,
        0,
        10.5,
        None,
        1.25,
    )
    assert to_sorted_tuples(parse_trip_lines(lines_df).select(*TRIP_COLUMNS)) == [
        expected
    ] * len(lines)
