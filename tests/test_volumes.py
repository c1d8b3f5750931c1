"""Tests that large loads stay within shuffle and storage budgets without changing results. All trips are synthetic."""

import hashlib
import uuid
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparing import assert_same_rows, run_sql, list_parquet_files
from tests.samples import JANUARY, make_trip
from tripmart.models import predictors
from tripmart.operators import joins, merging
from tripmart.operators.trips import clean_trips
from tripmart.plans import (
    compaction,
    datasets,
    full_run,
    reporting,
    resumable_load,
    steps,
)
from tripmart.plans.lakehouse import FACT_KEY
from tripmart.schemas import INT, STRING, make_schema
from tripmart.sources.inputs import read_input
from tripmart.streaming import ingest
from tripmart.workspace import create_small_dataframe, materialize

TRIP_COUNT = 6000


@pytest.fixture(scope="module")
def trips_dir(tmp_path_factory):
    """Write `TRIP_COUNT` trips across January and February, plus two reissues of the first 25% of them."""
    trips = [
        make_trip(datetime(2024, 1, 1, 0, 1) + timedelta(minutes=12 * i), 5)
        for i in range(TRIP_COUNT)
    ]
    reissues = [
        row | {"issue_no": issue_no}
        for issue_no in (2, 3)
        for row in trips[: TRIP_COUNT // 4]
    ]
    return samples.write_inputs(
        tmp_path_factory.mktemp("trips"), raw_trips=trips, reissued_trips=reissues
    )


@pytest.fixture
def shuffled(spark, set_conf, monkeypatch):
    """Return a function that measures an action's shuffle bytes per trip when the key set is too large to broadcast."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)

    def measure_shuffle_bytes(action):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return (
            sum(
                status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
                for stage_id in stage_ids
            )
            / TRIP_COUNT
        )

    return measure_shuffle_bytes


@pytest.mark.parametrize("version", [None, "issue"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_upsert_into_stored_rows_distinguishes_similar_and_null_keys(
    spark, monkeypatch, nulls_match, version
):
    digest = hashlib.sha256().hexdigest()
    schema = make_schema(key=STRING, issue=INT)
    keys = [digest, digest.upper(), f"{digest}\n", "61" * 32, "a" * 32, "", None]
    target_df = materialize(
        create_small_dataframe(
            spark, [(key, 0) for key in keys * 300], schema
        ).repartition(2)
    )
    batch_df = materialize(
        create_small_dataframe(
            spark,
            [(key, issue) for key in keys[::3] for issue in (1, 2, 2, None)],
            schema,
        )
    )
    options = {"version": version, "nulls_match": nulls_match}
    expected = merging.upsert_by_key(target_df, batch_df, ["key"], **options)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        merging.upsert_by_key(target_df, batch_df, ["key"], stored=True, **options),
        expected,
    )


def test_streaming_corrections_are_compared_without_shuffling_full_rows(
    spark, trips_dir, lake, shuffled
):
    datasets.seed_facts(lake.warehouse_facts, trips_dir)
    raw_df = read_input(spark, trips_dir, "reissued_trips")
    batch_df = materialize(
        clean_trips(
            raw_df.withColumn("digest", merging.row_digest(raw_df.schema)),
            ["issue_no", "digest"],
        )
    )
    assert shuffled(lambda: ingest.apply_corrections(lake, batch_df)) < 150
    ingest.apply_corrections(lake, batch_df)
    assert_same_rows(
        lake.warehouse_facts.read().drop("month"),
        run_sql(trips_dir, "${upsert_fact_trips}"),
    )


def test_compaction_shuffles_once_and_preserves_keys_it_cannot_recompute(
    spark, trips_dir, lake, shuffled
):
    malformed_columns = {
        "trip_key": F.expr(
            "CASE left(trip_key, 2) WHEN '00' THEN NULL WHEN '01' THEN 'odd' ELSE trip_key END"
        ),
        "pickup_datetime": F.expr("if(left(trip_key, 1) = 'f', NULL, pickup_datetime)"),
    }
    facts_df = datasets.read_facts(spark, trips_dir).withColumns(malformed_columns)
    lake.warehouse_facts.replace(facts_df.repartition(3), clustered=True)
    assert (
        shuffled(lambda: compaction.compact(lake.warehouse_facts, rows_per_file=200))
        < 120
    )
    assert_same_rows(lake.warehouse_facts.read(), facts_df)
    assert compaction.compact(lake.warehouse_facts, rows_per_file=200) == []


def test_large_versioned_upsert_does_not_shuffle_target_rows(
    spark, trips_dir, lake, shuffled
):
    datasets.seed_facts(lake.warehouse_facts, trips_dir)
    batch_df = materialize(datasets.read_reissued_facts(spark, trips_dir))
    assert (
        shuffled(
            lambda: lake.warehouse_facts.merge(
                batch_df, FACT_KEY, [JANUARY], version="issue_no"
            )
        )
        < 115
    )
    assert_same_rows(
        lake.warehouse_facts.read().drop("month"),
        run_sql(trips_dir, "${upsert_fact_trips}"),
    )


def test_dry_run_upsert_joins_only_reissued_months(spark, trips_dir, shuffled):
    expected = run_sql(trips_dir, "${upsert_by_key}")
    assert (
        shuffled(
            lambda: assert_same_rows(steps.upsert_by_key(spark, trips_dir), expected)
        )
        < 135
    )


def test_delete_matching_keys_joins_only_reissued_months(spark, trips_dir, shuffled):
    expected = run_sql(trips_dir, "${delete_matching_keys}")
    assert (
        shuffled(
            lambda: assert_same_rows(
                steps.delete_matching_keys(spark, trips_dir), expected
            )
        )
        < 130
    )


def test_staging_repartitions_by_month_before_adding_trip_keys(
    spark, trips_dir, lake, shuffled
):
    load_run = resumable_load.LoadRun(lake, read_input(spark, trips_dir, "raw_trips"))
    assert shuffled(lambda: load_run.stage(load_run.pending)) < 64
    assert_same_rows(load_run.staging.read(), datasets.read_facts(spark, trips_dir))


def test_report_refresh_after_large_reissues_does_not_shuffle_stored_rows(
    spark, trips_dir, lake, shuffled
):
    assert (
        shuffled(
            lambda: reporting.refresh_reports_incrementally(spark, trips_dir, lake.root)
        )
        < 180
    )
    assert_same_rows(
        reporting.read_reports(lake),
        run_sql(trips_dir, "${refresh_reports_incrementally}"),
    )


def test_distinct_key_count_shuffles_keys_at_half_size(
    spark, trips_dir, lake, shuffled
):
    result_df = resumable_load.load_pending_months(spark, trips_dir, lake.root)
    assert (
        shuffled(
            lambda: assert_same_rows(
                result_df, run_sql(trips_dir, "${load_pending_months}")
            )
        )
        < 55
    )


def test_full_run_stores_fewer_bytes_per_row_than_hex_key_length(
    spark, trips_dir, lake
):
    full_run.run_all_layers(spark, trips_dir, lake.root)
    for table in (lake.silver_trips, lake.gold_facts, lake.warehouse_facts):
        assert table.read().count() == TRIP_COUNT
        assert (
            sum(path.stat().st_size for path in list_parquet_files(table.path))
            < 64 * TRIP_COUNT
        )


def test_fare_model_fit_on_two_rows_per_feature_group_matches_full_fit(
    spark, trips_dir
):
    column_exprs = {
        "straight_miles": "ascii(trip_key) % 3 + 1D",
        "fare_amount": "float(crc32(trip_key) % 9 + 5)",
    }
    facts_df = datasets.read_facts(spark, trips_dir).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    train_df = materialize(
        facts_df.withColumn("fare_amount", F.expr("fare_amount * straight_miles"))
    )
    predictor = predictors.fare_predictor()
    pooled_model, full_model = (
        variant.fit(train_df, 1024, 1e-10)
        for variant in (predictor, replace(predictor, pooled=False))
    )
    assert pooled_model.stages[-1].summary.numInstances <= 2 * 3 * 48
    coefficients = pooled_model.stages[-1].coefficients.toArray()
    assert coefficients == pytest.approx(
        full_model.stages[-1].coefficients.toArray(), abs=1e-4
    )
