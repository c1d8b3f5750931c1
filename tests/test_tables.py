"""Tests for replace, append and upsert writes to stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit

from tests.comparing import to_sorted_tuples, list_parquet_files
from tests.samples import FEBRUARY, JANUARY, MARCH
from tripmart.schemas import DATE, INT, STRING, make_schema
from tripmart.workspace import create_small_dataframe

ROW_SCHEMA = make_schema(key=STRING, value=INT, month=DATE)
INITIAL_ROWS = [
    ("a", 1, JANUARY),
    ("b", 2, JANUARY),
    ("z", 3, FEBRUARY),
    (None, 4, JANUARY),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, ROW_SCHEMA)


@pytest.fixture(params=["table", "monthly_table"])
def table(request, lake, rows):
    """Return a table seeded with `INITIAL_ROWS`, parametrized over both table types."""
    table = getattr(lake, request.param)("test/rows", ROW_SCHEMA, ["value"])
    table.replace(rows(*INITIAL_ROWS))
    return table


@pytest.fixture
def monthly(lake, rows):
    table = lake.monthly_table("test/months", ROW_SCHEMA)
    table.replace(rows(*INITIAL_ROWS))
    return table


def list_staging_paths(table) -> list[str]:
    return [path.name for path in Path(table.path).iterdir() if "staging" in path.name]


def test_upsert_replaces_matching_keys_and_keeps_batch_duplicates(table, rows):
    batch = [("b", 7, JANUARY), ("b", 8, JANUARY), ("c", 9, MARCH)]
    for _ in range(2):
        table.upsert(rows(*batch), ["key"])
        assert to_sorted_tuples(table.read()) == [
            INITIAL_ROWS[0],
            *batch,
            *INITIAL_ROWS[2:],
        ]
    assert list_staging_paths(table) == []


def test_upsert_matches_null_keys_only_when_null_safe(table, rows):
    table.upsert(rows((None, 5, JANUARY)), ["key"])
    assert to_sorted_tuples(table.read())[3:] == [
        (None, 4, JANUARY),
        (None, 5, JANUARY),
    ]
    table.upsert(rows((None, 6, JANUARY)), ["key"], nulls_match=True)
    assert to_sorted_tuples(table.read())[3:] == [(None, 6, JANUARY)]


def test_upsert_matches_on_all_composite_key_columns(table, rows):
    table.upsert(rows(("a", 2, JANUARY), ("b", 1, JANUARY)), ["key", "value"])
    assert table.read().count() == len(INITIAL_ROWS) + 2


def test_versioned_upsert_matches_sequential_upserts(table, rows):
    batches_df = rows(
        ("a", 20, JANUARY), ("a", 30, JANUARY), ("a", 31, JANUARY), ("b", 21, JANUARY)
    )
    table.upsert(
        batches_df.withColumn("issue", expr("value div 10")), ["key"], version="issue"
    )
    assert [value for _, value, _ in to_sorted_tuples(table.read())] == [
        30,
        31,
        21,
        3,
        4,
    ]


def test_empty_upsert_is_noop_with_keys_and_truncates_without_keys(table, rows):
    table.upsert(rows(), ["key"])
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS
    table.upsert(rows(), [])
    assert table.read().count() == 0 and table.read().schema == ROW_SCHEMA


def test_failed_write_preserves_existing_rows(table, rows):
    failing_df = table.read().withColumn(
        "value", expr("if(key = 'z', raise_error('lost task'), 0)")
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.upsert(failing_df, ["key"]),
        lambda: table.append(failing_df),
    ):
        with pytest.raises(Exception, match="lost task"):
            write()
        assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_crash_before_stale_partition_cleanup_leaves_complete_partitions_and_rerun_recovers(
    monthly, rows, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr("tripmart.sinks.tables._no_rows", simulate_crash)
        monthly.replace(rows(("c", 9, JANUARY)))
    assert to_sorted_tuples(monthly.read()) == [("c", 9, JANUARY), ("z", 3, FEBRUARY)]
    monthly.replace(rows(("c", 9, JANUARY)))
    assert to_sorted_tuples(monthly.read()) == [("c", 9, JANUARY)]


def test_append_writes_selected_columns_and_preserves_existing_files(table, rows):
    files_before = list_parquet_files(table.path)
    table.append(rows(("c", 9, JANUARY)), ["key", "month"])
    table.append(
        rows(("d", 9, JANUARY)).select("month", "value", "key", lit(0).alias("surplus"))
    )
    assert to_sorted_tuples(table.read())[2:4] == [
        ("c", None, JANUARY),
        ("d", 9, JANUARY),
    ]
    assert files_before < list_parquet_files(table.path)


def test_append_rejects_columns_missing_from_batch_or_table(table, rows):
    with pytest.raises(AnalysisException):
        table.append(rows().drop("value"), ["key", "value"])
    with pytest.raises(ValueError, match="surplus"):
        table.append(rows().withColumn("surplus", lit(0)), ["surplus"])


def test_writes_do_not_rewrite_other_partitions(monthly, rows):
    february_files = list_parquet_files(monthly.folder(FEBRUARY))
    assert monthly.upsert(rows(("a", 5, JANUARY)), ["key"]).months == [JANUARY]
    monthly.delete(rows(("b", 0, JANUARY)), ["key"], [JANUARY])
    assert to_sorted_tuples(monthly.read([JANUARY])) == [
        ("a", 5, JANUARY),
        (None, 4, JANUARY),
    ]
    monthly.replace(rows(("y", 9, FEBRUARY)), [JANUARY, MARCH])
    assert to_sorted_tuples(monthly.read()) == [("z", 3, FEBRUARY)]
    assert list_parquet_files(monthly.folder(FEBRUARY)) == february_files


def test_write_result_reports_row_count_columns_and_partition_sizes(monthly, rows):
    result = monthly.replace(rows(*INITIAL_ROWS), [JANUARY])
    assert (result.row_count, result.columns, list(result.folder_bytes)) == (
        3,
        ROW_SCHEMA.names,
        [monthly.folder(JANUARY)],
    )
    assert result.size_bytes == sum(
        path.stat().st_size for path in list_parquet_files(monthly.folder(JANUARY))
    )


def test_read_lists_only_requested_partitions(monthly):
    assert all(
        "month=2024-02-01" in path for path in monthly.read([FEBRUARY]).inputFiles()
    )
    assert monthly.read([MARCH]).count() == 0
