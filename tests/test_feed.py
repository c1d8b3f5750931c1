"""Tests for the live feed audits, using hand-computed expected results."""

from datetime import datetime

from tests import samples
from tests.comparing import to_sorted_tuples
from tests.samples import make_trip
from tripmart.quality.feed import lateness_by_grace, find_feed_gaps
from tripmart.schemas import TRIP_FEED_SCHEMA


def _make_timestamp(time):
    return datetime.fromisoformat(f"2024-01-05 {time}")


def test_lateness_uses_first_message_and_counts_arrival_at_deadline_as_late(spark):
    messages = [
        make_trip(received_at=_make_timestamp("23:00")),
        make_trip(received_at=_make_timestamp("10:10")),
        make_trip(minutes=20, received_at=_make_timestamp("11:29:59.999999")),
        make_trip(minutes=30, received_at=_make_timestamp("11:30")),
        make_trip(fare_amount=-1.0, received_at=_make_timestamp("23:00")),
    ]
    lateness_df = lateness_by_grace(
        samples.make_df(spark, messages, TRIP_FEED_SCHEMA), [0, 1800, 3600]
    )
    actual = to_sorted_tuples(
        lateness_df.select("grace_seconds", "late_trips", "trips")
    )
    assert set(actual) == {(0, 2, 3), (1800, 1, 3), (3600, 0, 3)}


def test_finds_gaps_of_at_least_one_hour_per_vendor(spark):
    arrival_times_by_vendor = {
        1: ["10:00", "10:30", "10:30", "11:30", "12:29:59.5"],
        2: ["11:00"],
        None: ["09:00", "12:00"],
    }
    messages = [
        make_trip(vendorid=vendor, received_at=_make_timestamp(time))
        for vendor, times in arrival_times_by_vendor.items()
        for time in times
    ]
    actual = to_sorted_tuples(
        find_feed_gaps(samples.make_df(spark, messages, TRIP_FEED_SCHEMA))
    )
    assert set(actual) == {
        (1, _make_timestamp("10:30"), _make_timestamp("11:30"), 3600),
        (None, _make_timestamp("09:00"), _make_timestamp("12:00"), 10800),
    }
