"""Tests for the skew-handling operators and the physical plans that the jobs rely on."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.comparing import get_final_plan, to_sorted_tuples
from tripmart.jobs import JOBS
from tripmart.operators import joins, quantiles
from tripmart.operators.merging import delete_matching_keys
from tripmart.operators.ordering import number_rows, sort_rows, with_running_aggregates
from tripmart.operators.reports import REPORTS
from tripmart.plans import datasets
from tripmart.schemas import DOUBLE, INT, make_schema
from tripmart.workspace import create_small_dataframe, materialize


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, half of which have the key 7."""
    ids_df = spark.range(30000, numPartitions=10)
    return ids_df.selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS key", "sha1(string(id)) AS load"
    )


def test_sort_spreads_hot_key_across_partitions(skewed, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_pdf = (
        sort_rows(skewed, ["key"])
        .select("key", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert sorted_pdf.key.is_monotonic_increasing
    assert sorted_pdf.task.value_counts().max() < len(sorted_pdf) / 4


def test_row_numbers_are_consecutive_in_sort_order(skewed, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        skewed.select("key"), [desc("key")], "number", first=2**40
    )
    keys = sorted((row.key for row in skewed.collect()), reverse=True)
    assert to_sorted_tuples(numbered_df) == list(enumerate(keys, start=2**40))


@pytest.mark.parametrize(
    "combine, in_python",
    [(F.sum, lambda a, b: a + b), (F.min, min)],
    ids=["sum", "min"],
)
def test_running_aggregates_carry_across_buckets(spark, combine, in_python):
    rng, rows, expected = random.Random(0), [], []
    for key in (1, 2, None):
        values = [rng.randint(-99, 99) for _ in range(50)]
        running = list(accumulate(values, in_python))
        rows += [(key, position, value) for position, value in enumerate(values)]
        expected += [
            (*row, preceding, running[-1])
            for row, preceding in zip(rows[-len(values) :], [None, *running])
        ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), make_schema(key=INT, place=INT, value=INT)
    )
    assert (
        to_sorted_tuples(
            with_running_aggregates(
                df, ["key"], "place", expr("place div 7"), ["value"], combine
            )
        )
        == expected
    )


@pytest.mark.parametrize("fraction", [0.25, 0.5, 0.9])
def test_quantiles_are_exact(spark, fraction):
    rng = np.random.default_rng(0)
    groups = {
        size: (rng.standard_cauchy(size) * 10).round().tolist()
        for size in (1, 2, 3, 4, 11, 1001)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    quantiles_df = (
        quantiles.rank_values(
            create_small_dataframe(spark, rows, make_schema(size=INT, value=DOUBLE)),
            ["size"],
            "value",
        )
        .groupBy("size")
        .agg(
            quantiles.interpolated_quantile("value", fraction).alias("between"),
            quantiles.discrete_quantile("value", fraction).alias("actual"),
        )
    )
    expected = [
        pytest.approx(
            (
                size,
                np.quantile(values, fraction),
                np.quantile(values, fraction, method="inverted_cdf"),
            )
        )
        for size, values in groups.items()
    ]
    assert to_sorted_tuples(quantiles_df) == [(0, None, None), *expected]


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    spark, skewed, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    batch_df = spark.range(8, 30000).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_final_plan(
        delete_matching_keys(skewed, batch_df, ["key"])
    )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    remaining_df = delete_matching_keys(skewed, batch_df, ["key"])
    assert "skew=true" in get_final_plan(remaining_df)
    assert remaining_df.count() == 15004


def test_task_retries_do_not_lose_or_duplicate_rows(skewed, lake, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")

    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost executor")
            yield batch

    numbered_df = number_rows(
        skewed.mapInArrow(fail_first_attempt, skewed.schema), ["key"], "number"
    )
    table = lake.table("test/numbered", numbered_df.schema)
    assert (
        table.replace(
            numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema)
        ).row_count
        == 30000
    )
    counts = (
        table.read()
        .selectExpr(
            "count(*)", "count(DISTINCT id)", "count(DISTINCT number)", "max(number)"
        )
        .first()
    )
    assert set(counts) == {30000}


def test_size_estimates_do_not_grow_over_iterations(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_cleaning_pushes_down_filters_shuffles_once_and_avoids_python_udfs(
    spark, awkward_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "5000")
    plan = get_final_plan(
        datasets.read_facts(spark, awkward_dir).where("month = DATE '2024-01-01'")
    )
    pushed_filters = plan.split("PushedFilters: ")[1]
    assert (
        "EqualTo(file_month,2024-01-01)" in pushed_filters
        and "In(vendorid, [1,2])" in pushed_filters
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, awkward_dir, lake):
    lake.warehouse_facts.replace(datasets.read_facts(spark, awkward_dir))
    plan = get_final_plan(
        REPORTS["total_revenue_per_day"].from_facts(lake.warehouse_facts.read(), None)
    )
    assert "ReadSchema: struct<pickup_datetime:timestamp,total_amount:float>" in plan


@pytest.mark.parametrize(
    "name",
    ["route_matrix", "next_pickup_waits", "shareable_trips", "peak_concurrent_trips"],
)
def test_analytics_jobs_scan_once_without_joins_or_single_partition_exchanges(
    spark, awkward_dir, name
):
    plan = get_final_plan(JOBS[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["route_matrix", "next_pickup_waits"])
def test_running_totals_reuse_value_count_exchange(spark, awkward_dir, name):
    """Trips are shuffled to deduplicate, count values and compute running totals. The other shuffles carry subtotals."""
    plan = get_final_plan(JOBS[name](spark, awkward_dir))
    (reused_exchange,) = (
        line for line in plan.splitlines() if "ReusedExchange" in line
    )
    assert "count#" in reused_exchange and "file_month" not in reused_exchange
    assert plan.count("- Exchange") <= {"route_matrix": 7, "next_pickup_waits": 6}[name]
