"""Tests for reruns, restarts and failure handling in the layered loads."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_tuples, list_parquet_files
from tests.samples import FEBRUARY, JANUARY
from tripmart.jobs import ALL_JOBS
from tripmart.plans import datasets, file_loads, full_run
from tripmart.plans.resumable_load import LoadRun
from tripmart.schemas import TRIP_FILE_SCHEMA
from tripmart.sources.inputs import read_input
from tripmart.workspace import resolve_output_folder, get_shared_folder


def test_restart_skips_published_months_and_staged_months_are_not_visible(
    spark, awkward_dir, lake
):
    raw_df = read_input(spark, awkward_dir, "raw_trips")
    interrupted_run = LoadRun(lake, raw_df)
    interrupted_run.load([JANUARY])
    interrupted_run.stage([FEBRUARY])
    assert to_sorted_tuples(lake.warehouse_facts.read().select("month").distinct()) == [
        (JANUARY,)
    ]
    published_files = list_parquet_files(lake.warehouse_facts.path)

    restarted_run = LoadRun(lake, raw_df)
    restarted_run.load(restarted_run.pending, months_per_step=4)
    assert published_files < list_parquet_files(lake.warehouse_facts.path)
    assert restarted_run.staging.read().count() == 0
    assert_same_rows(
        lake.warehouse_facts.read(), datasets.read_facts(spark, awkward_dir)
    )
    assert LoadRun(lake, raw_df).pending == []


def test_full_run_is_idempotent_and_failure_preserves_reports(
    spark, awkward_dir, lake, tmp_path
):
    first_result = to_sorted_tuples(
        full_run.run_all_layers(spark, awkward_dir, lake.root)
    )
    assert (
        to_sorted_tuples(full_run.run_all_layers(spark, awkward_dir, lake.root))
        == first_result
    )
    assert spark.read.parquet(f"{lake.root}/audit/run_log").count() == 2 * 15

    report_files = list_parquet_files(f"{lake.root}/report")
    invalid_input_dir = samples.write_inputs(
        tmp_path / "in", zone_lookup=[samples.make_lookup_row(-1)]
    )
    with pytest.raises(Exception, match="must not be negative"):
        full_run.run_all_layers(spark, invalid_input_dir, lake.root)
    assert list_parquet_files(f"{lake.root}/report") == report_files


def test_full_run_from_landing_files_is_queryable_with_sql(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    samples.write_parquet(
        landing_dir / "yellow_tripdata_2024-01.parquet",
        [samples.make_trip(), samples.make_trip()],
        TRIP_FILE_SCHEMA,
    )
    members = samples.make_shapefile_members(
        [samples.shape(1, [samples.make_square_ring(0, 0, 2)])]
    )
    (landing_dir / "taxi_zones.zip").write_bytes(samples.make_zip_archive(members))
    (landing_dir / "taxi_zone_lookup.csv").write_text("A made-up error page")
    with pytest.raises(ValueError, match="gave no rows"):
        file_loads.run_from_files(spark, str(landing_dir), lake.root)

    (landing_dir / "taxi_zone_lookup.csv").write_text(
        f"{samples.LOOKUP_HEADER}\n1,North,Zone 1,Hail\n"
    )
    file_loads.run_from_files(spark, str(landing_dir), lake.root)
    lake.create_views()
    assert to_sorted_tuples(spark.sql("SELECT * FROM pickup_zone_count")) == [
        ("Zone 1", 1)
    ]
    star_join_sql = "SELECT total_amount, longitude FROM fact_trips JOIN dim_locations ON pickup_location_id = location_id"
    assert to_sorted_tuples(spark.sql(star_join_sql)) == [(10.5, 1.0)]


def test_scratch_space_uses_the_shared_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    mock_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in ALL_JOBS if f"| `{name}` |" not in job_docs] == []
