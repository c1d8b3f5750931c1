"""Tests for streaming jobs under batch replays, late-arriving data and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from tests import samples
from tests.comparing import to_sorted_tuples, list_parquet_files
from tests.samples import make_facts_df, make_trip
from tripmart.definitions import load_sql
from tripmart.operators.merging import row_digest
from tripmart.operators.trips import clean_trips
from tripmart.plans.lakehouse import FACT_KEY
from tripmart.schemas import RAW_TRIPS_SCHEMA, REISSUED_TRIPS_SCHEMA
from tripmart.sinks.tables import MonthPartitionedTable
from tripmart.streaming import ingest, queries, spells, totals
from tripmart.streaming.closed_hours import HourlyCounts
from tripmart.streaming.runner import read_parquet_stream
from tripmart.workspace import get_shared_folder


@pytest.fixture
def deliver(spark, lake):
    """Return a function that writes raw trips to a new input file and runs a streaming job over the pending files."""
    input_dir = Path(lake.root) / "inbox"

    def write_and_run(job, *trips):
        samples.write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            trips,
            RAW_TRIPS_SCHEMA,
        )
        job(
            lake,
            read_parquet_stream(
                spark, str(input_dir), RAW_TRIPS_SCHEMA, files_per_batch=1
            ),
        ).awaitTermination()

    return write_and_run


def test_deduplicates_across_restarts(spark, lake, deliver):
    deliver(ingest.append_facts, make_trip(), make_trip("2024-04-05"))
    deliver(
        ingest.append_facts, make_trip(extra=-0.0), make_trip(store_and_fwd_flag="Y")
    )
    assert ingest.read_streamed_facts(lake).count() == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_is_idempotent(spark, awkward_dir, lake):
    first_result = to_sorted_tuples(
        queries.stream_reject_rates(spark, awkward_dir, lake.root)
    )
    assert (
        to_sorted_tuples(queries.stream_reject_rates(spark, awkward_dir, lake.root))
        == first_result
    )


def test_micro_batches_clean_up_temporary_tables(spark, deliver):
    files_before = list_parquet_files(get_shared_folder(spark))
    deliver(spells.keep_spells, make_trip())
    assert list_parquet_files(get_shared_folder(spark)) == files_before


def test_crash_between_write_and_commit_does_not_double_count(
    lake, deliver, monkeypatch
):
    original_upsert = MonthPartitionedTable.upsert

    def upsert_and_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MonthPartitionedTable, "upsert", upsert_and_crash)
        deliver(totals.keep_refunds, make_trip(total_amount=-10.5, pulocationid=None))
    deliver(totals.keep_refunds, make_trip(pulocationid=None), make_trip())
    refunds_df = totals.refund_table(lake).read()
    assert to_sorted_tuples(
        refunds_df.select("pickup_location_id", "reversals", "charges")
    ) == [(None, 1, 1)]


def _apply_trip_correction(lake, issue_no, distance, **overrides):
    """Apply one trip correction and return the sorted trip distances in the warehouse."""
    raw_df = samples.make_df(
        lake.spark,
        [make_trip(trip_distance=distance, issue_no=issue_no, **overrides)],
        REISSUED_TRIPS_SCHEMA,
    )
    ingest.apply_corrections(
        lake,
        clean_trips(
            raw_df.withColumn("digest", row_digest(raw_df.schema)),
            ["issue_no", "digest"],
        ),
    )
    return [
        distance
        for (distance,) in to_sorted_tuples(
            lake.warehouse_facts.read().select("trip_distance")
        )
    ]


def test_handles_split_out_of_order_and_duplicate_corrections(spark, lake):
    lake.warehouse_facts.replace(
        make_facts_df(
            spark, make_trip(trip_distance=1.0), make_trip(minutes=5, trip_distance=9.0)
        )
    )
    assert _apply_trip_correction(lake, issue_no=3, distance=3.0) == [3.0, 9.0]
    assert _apply_trip_correction(lake, issue_no=2, distance=2.0) == [3.0, 9.0]
    for _ in range(2):
        assert _apply_trip_correction(lake, issue_no=3, distance=3.5) == [3.0, 3.5, 9.0]


def test_stale_correction_is_ignored_after_unrelated_upsert(spark, lake):
    _apply_trip_correction(lake, issue_no=3, distance=3.0)
    lake.warehouse_facts.upsert(
        make_facts_df(spark, make_trip(minutes=5, trip_distance=9.0)), FACT_KEY
    )
    assert _apply_trip_correction(lake, issue_no=2, distance=2.0) == [3.0, 9.0]


def test_new_checkpoint_preserves_previously_written_data(spark, lake, tmp_path):
    for run, minutes in enumerate((5, 10)):
        samples.write_parquet(
            tmp_path / f"inbox/{run}/0.parquet",
            [make_trip(minutes=minutes, issue_no=2)],
            REISSUED_TRIPS_SCHEMA,
        )
        for job in (ingest.upsert_corrections, spells.keep_spells):
            job(
                lake,
                read_parquet_stream(
                    spark, str(tmp_path / f"inbox/{run}"), REISSUED_TRIPS_SCHEMA
                ),
            ).awaitTermination()
        Path(lake.root, "progress").rename(tmp_path / f"earlier-progress-{run}")
    assert to_sorted_tuples(lake.warehouse_facts.read().select("trip_duration")) == [
        (5,),
        (10,),
    ]
    assert to_sorted_tuples(spells.read_sessions(lake).select("trips")) == [(2,)]


def test_output_file_count_is_independent_of_state_partitions(lake, deliver):
    deliver(
        ingest.append_facts, *(make_trip(minutes=minutes) for minutes in range(100))
    )
    assert len(list_parquet_files(f"{lake.root}/{ingest.STREAMED_FACTS_TABLE}")) <= 2


def test_late_trip_merges_two_sessions_idempotently(spark, lake):
    initial_trips = [
        make_trip(f"2024-01-05 {time}")
        for time in ("10:00:00", "11:00:00", "11:30:00.000001")
    ]
    spells.upsert_sessions(lake, make_facts_df(spark, *initial_trips), "first")
    assert spells.read_sessions(lake).count() == 3
    for _ in range(2):
        spells.upsert_sessions(
            lake, make_facts_df(spark, make_trip("2024-01-05 10:30:00")), "second"
        )
        merged_session, _ = to_sorted_tuples(spells.read_sessions(lake))
        assert merged_session == (
            1,
            datetime(2024, 1, 5, 10),
            datetime(2024, 1, 5, 11),
            3,
            31.5,
        )


def test_session_spans_month_boundary_without_rewriting_previous_partition(spark, lake):
    spells.upsert_sessions(
        lake, make_facts_df(spark, make_trip("2024-01-31 23:40")), "first"
    )
    january_files = list_parquet_files(spells.session_table(lake).path)
    spells.upsert_sessions(
        lake, make_facts_df(spark, make_trip("2024-02-01 00:10")), "second"
    )
    assert january_files < list_parquet_files(spells.session_table(lake).path)
    assert to_sorted_tuples(spells.read_sessions(lake)) == [
        (1, datetime(2024, 1, 31, 23, 40), datetime(2024, 2, 1, 0, 10), 2, 21)
    ]


def test_hourly_window_is_emitted_once_and_late_trips_go_to_side_output(spark, lake):
    counts = HourlyCounts(lake, grace_seconds=600)
    ten_am = datetime(2024, 1, 5, 10)
    eleven_am = datetime(2024, 1, 5, 11)

    def add_batch(batch_id, *times):
        facts_df = make_facts_df(
            spark, *(make_trip(f"2024-01-05 {time}", minutes=0) for time in times)
        )
        counts.add(
            facts_df.withColumn("sent_second", unix_seconds("dropoff_datetime")),
            batch_id,
        )

    add_batch("first", "10:05", "11:09:59")
    assert to_sorted_tuples(counts.closed_hours()) == []
    add_batch("second", "10:30", "11:10")
    for _ in range(2):
        add_batch("third", "10:45", "11:01")
        assert to_sorted_tuples(counts.closed_hours()) == [(1, ten_am, 2)]
        assert to_sorted_tuples(counts.open_hours()) == [(1, eleven_am, 3)]
        assert to_sorted_tuples(counts.late_trips().select("pickup_datetime")) == [
            (datetime(2024, 1, 5, 10, 45),)
        ]


@pytest.mark.parametrize("deliveries", [1, 40])
def test_store_and_forward_and_long_trips_are_late_regardless_of_batching(
    spark, tmp_path, deliveries
):
    rows = [
        make_trip(),
        make_trip(store_and_fwd_flag="Y"),
        make_trip(minutes=90),
        make_trip(pulocationid=None),
        make_trip("2024-01-20"),
    ]
    hourly_counts_df = queries.stream_closed_zone_hours(
        spark, samples.write_inputs(tmp_path, raw_trips=rows), deliveries=deliveries
    )
    ten_am = datetime(2024, 1, 5, 10)
    assert to_sorted_tuples(hourly_counts_df) == [
        (1, ten_am, 1, 2, True),
        (1, datetime(2024, 1, 20), 1, 0, False),
        (None, ten_am, 1, 0, True),
    ]
