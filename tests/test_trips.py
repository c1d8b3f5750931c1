"""Tests for the individual trip cleaning rules."""

import math
from datetime import date, datetime
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, struct

from tests.comparing import to_sorted_tuples
from tests.samples import JANUARY, make_facts_df, make_df, make_trip
from tripmart import schemas
from tripmart.functions import times
from tripmart.functions.numbers import magnitude_band, shortest_float_text
from tripmart.functions.parsing import convert, parse_text
from tripmart.months import month_range, parse_month, parse_months
from tripmart.operators.reports import REPORTS, monthly_totals
from tripmart.operators.trips import QUANTITY_COLUMNS, clean_trips
from tripmart.workspace import create_small_dataframe


def evaluate(spark, column_fn, data_type, values):
    """Apply `column_fn` to each value and return the results in input order."""
    df = create_small_dataframe(
        spark,
        enumerate(values),
        schemas.make_schema(place=schemas.INT, value=data_type),
    )
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("place", column_fn(col("value")).alias("result"))
        )
    ]


def test_cleaning_maps_codes_to_labels_and_adds_trip_key(spark):
    codes = dict(vendorid=2, ratecodeid=3, payment_type=2)
    facts_df = make_facts_df(
        spark, make_trip("2024-01-05 07:03:09", 12.5, total_amount=15.25, **codes)
    )
    trip_key = sha256(
        b"VeriFone Inc.||2024-01-05 07:03:09||1||2024-01-05 07:15:39||2||1||15.25"
    ).hexdigest()
    pickup = datetime(2024, 1, 5, 7, 3, 9)
    dropoff = datetime(2024, 1, 5, 7, 15, 39)
    amounts = (9.0, 0.0, 0.0, 0.0, 1.5, 0.0, 15.25, 0.0, 0.0)
    assert facts_df.schema.toNullable() == schemas.MONTHLY_FACT_SCHEMA
    assert to_sorted_tuples(facts_df) == [
        (
            trip_key,
            "VeriFone Inc.",
            pickup,
            dropoff,
            1,
            2.0,
            12.5,
            1,
            2,
            "Newark",
            "Cash",
            *amounts,
            JANUARY,
        )
    ]


def test_trip_key_skips_nulls_keeps_fractional_seconds_and_ignores_dst(spark):
    facts_df = make_facts_df(
        spark,
        make_trip("2024-03-10 02:30:00.120", pulocationid=None, total_amount=1e300),
    )
    hash_input = b"Creative Mobile Technologies||2024-03-10 02:30:00.12||2024-03-10 02:40:00.12||2||1||Infinity"
    assert facts_df.first().trip_key == sha256(hash_input).hexdigest()


def test_invalid_trips_are_dropped(spark):
    invalid_cases = [dict(vendorid=code) for code in (0, 3, None)] + [
        dict(ratecodeid=code) for code in (0, 7, None)
    ]
    invalid_cases += [
        {name: value} for name in QUANTITY_COLUMNS for value in (-1, None)
    ]
    invalid_cases += [{name: None} for name in schemas.TRIP_TIME_COLUMNS]
    boundary_trips = [
        make_trip("2024-01-31 23:50:00", 10),
        make_trip("2023-12-31 23:59:59.999999", file_month=JANUARY),
    ]
    assert (
        make_facts_df(
            spark,
            *(make_trip(**overrides) for overrides in invalid_cases),
            *boundary_trips
        ).count()
        == 0
    )


def test_edge_case_trips_are_kept(spark):
    edge_cases = dict(
        passenger_count=0,
        total_amount=math.nan,
        extra=-1e-60,
        pulocationid=None,
        payment_type=None,
    )
    rows = [make_trip(**{name: value}) for name, value in edge_cases.items()] + [
        make_trip("2024-01-01"),
        make_trip(minutes=-1),
    ]
    assert make_facts_df(spark, *rows).count() == len(rows)


def test_deduplicates_raw_rows_but_keeps_rows_equal_only_after_cleaning(spark):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(store_and_fwd_flag="Y"),
        make_trip(total_amount=10.5000000001),
    ]
    facts = to_sorted_tuples(make_facts_df(spark, *rows))
    assert len(facts) == 3 and len(set(facts)) == 1


def test_invalid_payment_codes_map_to_unknown_and_nulls_are_preserved(spark):
    facts_df = make_facts_df(
        spark, *(make_trip(payment_type=code) for code in (0, 6, 7, None))
    )
    assert to_sorted_tuples(facts_df.select("payment_type")) == [
        ("Unknown",),
        ("Unknown",),
        ("Voided trip",),
        (None,),
    ]


def test_duration_truncates_timestamps_to_seconds(spark):
    facts_df = make_facts_df(
        spark, make_trip("2024-01-05 10:00:00.900", 0.2 / 60), make_trip(minutes=-1)
    )
    assert to_sorted_tuples(facts_df.select("trip_duration")) == [(-1.0,), (1 / 60,)]


def test_missing_trip_column_raises(spark):
    with pytest.raises(AnalysisException, match="airport_fee"):
        clean_trips(make_df(spark, [make_trip()]).drop("airport_fee"))


def test_floats_format_as_shortest_round_trip_string(spark):
    known_values = [12.0, 15.3, 1e7, 1e-4, 123456792.0, math.nan]
    expected = ["12.0", "15.3", "1.0E7", "1.0E-4", "1.2345679E8", "NaN"]
    assert evaluate(spark, shortest_float_text, schemas.FLOAT, known_values) == expected
    random_values = (10 ** np.random.default_rng(0).uniform(-30, 30, 2000)).astype(
        "float32"
    )
    formatted = evaluate(
        spark, shortest_float_text, schemas.FLOAT, random_values.tolist()
    )
    assert [float(text) for text in formatted] == [
        float(str(value)) for value in random_values
    ]


def test_magnitude_bands_are_monotonic(spark):
    sorted_values = [-math.inf, -1e9, -2.0, -0.0, 1e-9, 0.5, 2.0, 1e300, math.inf]
    bands = evaluate(spark, magnitude_band, schemas.DOUBLE, sorted_values)
    assert bands == sorted(bands)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_values_become_null(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    cases_by_type = {
        schemas.INT: {
            " 2 ": 2,
            "+007": 7,
            "1.0": None,
            "CARD": None,
            "": None,
            "2147483648": None,
        },
        schemas.FLOAT: {
            ".5": 0.5,
            "25e-1": 2.5,
            "6,85": None,
            "$6": None,
            "7d": None,
            "0x1p3": None,
        },
        schemas.TIMESTAMP: {
            "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
            **dict.fromkeys(
                [
                    "2024-02-30 00:00:00",
                    "2024-01-01",
                    "2024",
                    "now",
                    "2024-01-01 00:00:00+02:00",
                    None,
                ]
            ),
        },
    }
    for data_type, cases in cases_by_type.items():
        assert evaluate(
            spark, lambda text: parse_text(text, data_type), schemas.STRING, cases
        ) == list(cases.values())
    doubles = [-0.5, 6.5, math.nan, 1e12]
    integers = evaluate(
        spark,
        lambda value: convert(value, schemas.DOUBLE, schemas.INT),
        schemas.DOUBLE,
        doubles,
    )
    assert integers == [0, 6, None, None]


def test_datetime_functions_handle_pre_epoch_timestamps(spark):
    def extract_date_parts(timestamp):
        return struct(
            times.utc_date(timestamp),
            times.hour_of_day(timestamp),
            times.weekday_name(timestamp, "UTC"),
        )

    (actual,) = evaluate(
        spark,
        extract_date_parts,
        schemas.TIMESTAMP,
        [datetime(1969, 12, 31, 23, 59, 59, 500000)],
    )
    assert list(actual.values()) == [date(1969, 12, 31), 23, "Wednesday"]


def test_reports_use_warehouse_timezone_for_weekday_and_utc_for_hour(spark):
    facts_df = make_facts_df(
        spark, make_trip("2024-01-05 16:59:59"), make_trip("2024-01-05 17:00:00")
    )
    report = REPORTS["total_trip_per_day_and_hour"]
    assert to_sorted_tuples(report.from_facts(facts_df, None)) == [
        ("Friday", 16, 1),
        ("Saturday", 17, 1),
    ]
    utc_report_df = report.from_monthly_totals(monthly_totals(facts_df, "UTC"), None)
    assert to_sorted_tuples(utc_report_df) == [("Friday", 16, 1), ("Friday", 17, 1)]


def test_tip_report_counts_tipped_trips(spark):
    facts_df = make_facts_df(
        spark,
        make_trip(tip_amount=0.0),
        make_trip("2024-01-05 23:59:00", tip_amount=0.01),
    )
    assert to_sorted_tuples(
        REPORTS["total_tips_per_2_hours"].from_facts(facts_df, None)
    ) == [("22 - 24", 1)]


def test_revenue_rounds_half_to_even(spark):
    facts_df = make_facts_df(spark, make_trip(total_amount=0.125))
    assert to_sorted_tuples(
        REPORTS["total_revenue_per_day"].from_facts(facts_df, None)
    ) == [("Friday", 0.12)]


@pytest.mark.parametrize(
    "key", ["", None, "2024-01", "2024-01-02", "2024-13-01", "20240101", "2024-01-01\n"]
)
def test_malformed_month_keys_are_rejected(key):
    with pytest.raises(ValueError):
        parse_month(key)


def test_month_ranges():
    assert month_range("2023-12-01", "2024-01-01") == [date(2023, 12, 1), JANUARY]
    for start, end in (("2024-02-01", "2024-01-01"), ("2024-02-01", None)):
        with pytest.raises(ValueError):
            month_range(start, end)
    with pytest.raises(ValueError):
        parse_months([])
