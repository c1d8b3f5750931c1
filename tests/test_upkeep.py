"""Tests for maintenance jobs on existing tables: layer rebuilds, incremental loads, zone history and compaction."""

from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_tuples, list_parquet_files
from tests.samples import FEBRUARY, JANUARY, make_facts_df, make_trip
from tripmart.plans import compaction, datasets, increments, zone_history
from tripmart.plans.zone_releases import build_released_dimension
from tripmart.schemas import SOURCE_TRIPS_SCHEMA
from tripmart.sinks.tables import SnapshotTable
from tripmart.sources.inputs import read_input


def _read_pickups_by_file(directory):
    """Return each file's pickup timestamps, asserting that they are sorted within and across files."""
    pickups = sorted(
        pq.ParquetFile(path).read(["pickup_datetime"])[0].to_pylist()
        for path in list_parquet_files(directory)
    )
    assert all(
        earlier <= later
        for earlier, later in pairwise(
            ts for file_pickups in pickups for ts in file_pickups
        )
    )
    return pickups


def test_incremental_load_deduplicates_across_runs_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    rows = [
        make_trip(),
        make_trip(vendorid=9),
        make_trip(),
        make_trip(store_and_fwd_flag="Y"),
        make_trip("2088-02-03"),
        make_trip("2088-02-03"),
    ]
    source_df = samples.make_df(
        spark,
        [row | {"trip_id": 10 * i} for i, row in enumerate(rows, 1)],
        SOURCE_TRIPS_SCHEMA,
    )
    assert increments.append_increment(lake, source_df.filter("trip_id <= 20")) == 1

    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SnapshotTable, "append", simulate_crash)
        increments.append_increment(lake, source_df.filter("trip_id <= 40"))
    assert [increments.append_increment(lake, source_df) for _ in range(2)] == [1, 0]
    assert to_sorted_tuples(
        increments.source_facts(lake).read().select("trip_id", "loaded_in_run")
    ) == [(10, 1), (40, 2), (50, 2)]


def test_zone_history_matches_release_replay_for_full_and_incremental_runs(
    spark, city_dir, lake, tmp_path
):
    city_df = datasets.dimension(spark, city_dir).selectExpr(
        "*", "bigint(NULL) AS release_id"
    )
    released_df = build_released_dimension(
        datasets.read_released_lookup(spark, city_dir),
        datasets.read_released_features(spark, city_dir),
    )
    rows = (
        city_df.unionByName(released_df)
        .orderBy("release_id", "shape_area", "borough", "zone", ascending=[1, 0, 1, 1])
        .collect()
    )
    zone_names, versions_by_location = {}, {}
    for row in rows:
        zone_names.setdefault(
            (row.release_id, row.location_id), (row.borough, row.zone)
        )
    for (release_id, location_id), name in zone_names.items():
        versions = versions_by_location.setdefault(location_id, [])
        if not versions or versions[-1][:2] != name:
            versions.append((*name, release_id))
    expected = [
        (location_id, version_no, *version, next_version[2])
        for location_id, versions in sorted(versions_by_location.items())
        for version_no, (version, next_version) in enumerate(
            pairwise([*versions, (None,) * 3]), 1
        )
    ]
    assert max(row[1] for row in expected) > 1

    release_ids = sorted({release_id for release_id, _ in zone_names} - {None})
    for name in ("zone_lookup", "zone_shapes", "zone_csv_files", "zone_archives"):
        input_df = read_input(spark, city_dir, name)
        earlier_df = (
            input_df.filter(input_df.release_id < release_ids[len(release_ids) // 2])
            if "release_id" in input_df.columns
            else input_df
        )
        earlier_df.write.parquet(str(tmp_path / f"earlier/{name}.parquet"))
    assert (
        to_sorted_tuples(
            zone_history.track_zone_history(spark, str(tmp_path / "earlier"), lake.root)
        )
        != expected
    )
    assert (
        to_sorted_tuples(zone_history.track_zone_history(spark, city_dir, lake.root))
        == expected
    )
    files_before = list_parquet_files(lake.root)
    zone_history.track_zone_history(spark, city_dir, lake.root)
    assert list_parquet_files(lake.root) == files_before
    assert (
        to_sorted_tuples(zone_history.track_zone_history(spark, city_dir)) == expected
    )


@pytest.fixture
def fragmented(spark, lake):
    """Return a fact table with January written in five appends and February in a single file.

    About a third of January's trips share the same pickup timestamp.
    """
    trips = [
        make_trip(datetime(2024, 1, 2) + timedelta(hours=i % 3 and i), 1 + i / 60)
        for i in range(100)
    ]
    lake.warehouse_facts.replace(make_facts_df(spark, make_trip("2024-02-02")))
    for batch_index in range(5):
        lake.warehouse_facts.append(
            make_facts_df(spark, *trips[batch_index::5], make_trip())
        )
    return lake.warehouse_facts


def test_compaction_writes_sorted_files_and_rewrites_only_fragmented_partitions(
    fragmented,
):
    rows_before = fragmented.read().toArrow()
    february_files = list_parquet_files(fragmented.folder(FEBRUARY))
    assert compaction.compact(fragmented, rows_per_file=30) == [JANUARY]
    assert sorted(map(len, _read_pickups_by_file(fragmented.folder(JANUARY)))) == [
        15,
        30,
        30,
        30,
    ]
    assert_same_rows(fragmented.read(), rows_before)
    assert list_parquet_files(fragmented.folder(FEBRUARY)) == february_files
    assert compaction.compact(fragmented, rows_per_file=30) == []


def test_compaction_does_not_commit_on_row_loss(fragmented, monkeypatch):
    files_before = list_parquet_files(fragmented.path)
    original_number_rows = compaction.number_rows
    monkeypatch.setattr(
        compaction,
        "number_rows",
        lambda *args, **kwargs: original_number_rows(*args, **kwargs).filter(
            "place > 0"
        ),
    )
    with pytest.raises(RuntimeError, match="changed"):
        compaction.compact(fragmented)
    assert list_parquet_files(fragmented.path) == files_before
