"""Tests for the source readers and the CSV export. All corrupted files here are synthetic."""

import math
import random
import uuid

import pytest
from pyspark.sql.functions import lit

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.samples import (
    FEBRUARY,
    JANUARY,
    LOOKUP_HEADER,
    make_df,
    shape,
    make_shapefile_members,
    make_square_ring,
    make_trip,
    make_zip_archive,
)
from tripmart import schemas
from tripmart.plans import file_loads, zone_releases
from tripmart.schemas import TRIP_CSV_LINES_SCHEMA
from tripmart.sinks.csv_export import export_csv
from tripmart.sources import trip_csv, zone_archives, zone_csv
from tripmart.sources.inputs import read_input
from tripmart.workspace import create_small_dataframe


def test_read_input_raises_on_missing_column(spark, tmp_path):
    samples.write_parquet(
        tmp_path / "raw_trips.parquet", [make_trip()], schemas.RAW_TRIPS_SCHEMA[:-1]
    )
    with pytest.raises(ValueError, match="airport_fee"):
        read_input(spark, str(tmp_path), "raw_trips")


def test_ingest_handles_schema_drift_and_takes_month_from_filename(spark, tmp_path):
    out_of_month_trip = make_trip("2024-03-10 02:30:00")
    legacy_schema = schemas.make_schema(
        **{
            name.upper(): data_type
            for name, data_type in schemas.schema_to_dict(
                schemas.TRIP_FILE_SCHEMA
            ).items()
        }
        | dict(VENDORID=schemas.LONG, PASSENGER_COUNT=schemas.DOUBLE)
    )
    legacy_row = {name.upper(): value for name, value in out_of_month_trip.items()}
    samples.write_parquet(
        tmp_path / "yellow_tripdata_2024-01.parquet", [legacy_row], legacy_schema
    )
    for month in ("2024-02", "2024-03"):
        samples.write_parquet(
            tmp_path / f"yellow_tripdata_{month}.parquet",
            [out_of_month_trip],
            schemas.TRIP_FILE_SCHEMA,
        )

    ingested_df = file_loads.ingest_months(
        spark, str(tmp_path), month_keys=["2024-01-01", "2024-02-01"]
    )
    expected = [out_of_month_trip | dict(month=month) for month in (JANUARY, FEBRUARY)]
    assert_same_rows(ingested_df, make_df(spark, expected, schemas.BRONZE_TRIPS_SCHEMA))


def test_csv_export_is_lossless_and_idempotent(spark, tmp_path):
    flags = [
        " N ",
        'a,"b"',
        "line\nbreak",
        "both\r\nends",
        "return\r",
        "back\\slash",
        "#",
        "\\N",
        "null",
        "é\t",
        '"',
    ]
    rng = random.Random(0)
    flags += [
        None,
        *(
            "".join(rng.choices("a ,\"'\\\n\r\t\0#\ufeff", k=rng.randint(1, 5)))
            for _ in range(2000)
        ),
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [make_trip(store_and_fwd_flag=flag) for flag in flags] + [
        make_trip(extra=number) for number in numbers
    ]
    rows += [
        make_trip(pickup_time)
        for pickup_time in (
            "2024-03-10 02:30:00.000001",
            "1899-12-31 23:59:59.5",
            "0001-01-01",
        )
    ] + [{}, {}]
    samples.write_parquet(
        tmp_path / "in" / "a+b trips.parquet", rows, schemas.TRIP_FILE_SCHEMA
    )

    for _ in range(2):
        exported_df = export_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        exported_df,
        spark.read.parquet(str(tmp_path / "in")).select(
            lit("a+b trips").alias("source"), "*"
        ),
    )
    (part_file,) = (tmp_path / "out" / "source=a+b trips").glob("*.csv")
    assert part_file.read_text().startswith(",".join(schemas.TRIP_COLUMNS) + "\n")


def test_malformed_trip_lines_do_not_fail_parsing(spark):
    rng = random.Random(0)
    lines = [
        "7" + ",x" * 30000,
        *("7," + "".join(rng.choices('1.e ,"\\\r\0#-', k=30)) for _ in range(2000)),
    ]
    lines_df = create_small_dataframe(
        spark,
        [("yellow.csv", 2 + index, line) for index, line in enumerate(lines)],
        TRIP_CSV_LINES_SCHEMA,
    )
    assert [row.vendorid for row in trip_csv.parse_trip_lines(lines_df).collect()] == [
        7
    ] * len(lines)


def test_lookup_csv_parsing_preserves_field_values(spark, tmp_path):
    text = (
        f'\ufeff{LOOKUP_HEADER}\r\n\r\n007, North ,"a ""b"",\r\nc",""\n,é,N/A,"""\\"\n'
        + "1,a,b,c\n" * 20000
    )
    (tmp_path / "lookup.csv").write_bytes(text.encode())
    zones_df = zone_csv.get_zone_rows(
        zone_csv.parse_zone_csv(zone_csv.scan_zone_csv(spark, str(tmp_path)))
    )
    expected = [(1, "a", "b", "c")] * 20000 + [
        (7, " North ", 'a "b",\r\nc', None),
        (None, "é", "N/A", '"\\'),
    ]
    assert to_sorted_tuples(zones_df.drop("file_path")) == expected


def test_malformed_lookup_file_is_rejected_entirely(spark, lake):
    valid_csv = f"{LOOKUP_HEADER}\n1,a,b,c\n"
    reason_by_content = {
        None: "no content",
        "": "unexpected header",
        valid_csv.lower(): "unexpected header",
        **{
            f"{valid_csv}{record}": "broken quoting"
            for record in ('2,"a,b,c', '2,a"b",c,d', '2,"a"b,c,d')
        },
        **{
            f"{valid_csv}{record}": "wrong number of fields"
            for record in ("2,a,b", "2,a,b,c,", " ", '""')
        },
        **{
            f"{valid_csv}{invalid_id},a,b,c": "malformed location id"
            for invalid_id in ("-1", "1.0", " 1", "2147483648", "LocationID")
        },
    }
    csv_files_df = create_small_dataframe(
        spark, enumerate([*reason_by_content, valid_csv]), schemas.ZONE_CSV_FILES_SCHEMA
    )
    zones_df = zone_releases.load_zone_csv_files(lake, csv_files_df)
    assert to_sorted_tuples(zones_df) == [(len(reason_by_content), 1, "a", "b", "c")]
    rejected_df = spark.read.parquet(f"{lake.root}/audit/rejected_zone_files")
    assert to_sorted_tuples(rejected_df.select("release_id", "reason")) == list(
        enumerate(reason_by_content.values())
    )


def test_shapefile_round_trip(spark, tmp_path):
    shapes = [
        shape(
            1,
            [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1, hole=True)],
            zone="Café Ørsted",
            objectid=2**40,
        ),
        shape(None, None, zone=None, shape_area=None),
        shape(3, [make_square_ring(-73.123456789012345, 40.1, 1e-3)]),
    ]
    (tmp_path / "zones.zip").write_bytes(
        make_zip_archive(
            {"__MACOSX/area/._zones.shp": b"junk"} | make_shapefile_members(shapes)
        )
    )
    archives_df = zone_archives.scan_zone_shapes(spark, str(tmp_path))
    features_df = zone_archives.get_features(zone_archives.decode_archives(archives_df))

    columns = [*schemas.SHAPE_ATTRIBUTES_SCHEMA.names, "rings"]
    expected = [{name: row[name] for name in columns} for row in shapes]
    assert (
        features_df.sort("feature_no").select(columns).toArrow().to_pylist() == expected
    )
    summary_df = zone_releases.describe_features(features_df).drop(
        *schemas.SHAPE_ATTRIBUTES_SCHEMA.names
    )
    assert to_sorted_tuples(summary_df)[:2] == [
        (1, 2, 10, 0, 0, 4, 4, samples.DEGREES_WKT),
        (2, 0, 0, None, None, None, None, samples.DEGREES_WKT),
    ]


def test_invalid_archives_are_audited_without_blocking_valid_ones(spark, lake):
    feature = shape(1, [make_square_ring(0, 0, 1)])
    members = make_shapefile_members([feature, feature])
    reason_by_content = {
        None: "no content",
        make_zip_archive(members)[:-30]: "unreadable",
        make_zip_archive(
            members | {"area/zones.shp": members["area/zones.shp"][:-8]}
        ): "unreadable",
        make_zip_archive(
            members | {"area/zones.DBF": members["area/zones.DBF"][:-8]}
        ): "unreadable",
        make_zip_archive(
            members
            | {"area/zones.DBF": make_shapefile_members([feature])["area/zones.DBF"]}
        ): "unreadable",
        make_zip_archive({"zones.shp": members["area/zones.shp"]}): "no .dbf member",
        make_zip_archive(
            make_shapefile_members([feature], kind=3)
        ): "not a polygon shapefile",
    }
    archives_df = create_small_dataframe(
        spark,
        enumerate([*reason_by_content, make_zip_archive(members)]),
        schemas.ZONE_ARCHIVES_SCHEMA,
    )
    features_df = zone_releases.load_zone_archives(lake, archives_df)
    assert to_sorted_tuples(features_df.select("release_id", "feature_no")) == [
        (len(reason_by_content), 1),
        (len(reason_by_content), 2),
    ]
    rejected_df = spark.read.parquet(f"{lake.root}/audit/rejected_zone_archives")
    assert to_sorted_tuples(
        rejected_df.selectExpr("release_id", "split_part(reason, ':', 1)")
    ) == list(enumerate(reason_by_content.values()))


def test_randomly_corrupted_archives_do_not_fail_decoding(spark):
    rng = random.Random(0)
    members = make_shapefile_members([shape(1, [make_square_ring(0, 0, 1)])])

    def corrupt_bytes(content: bytes) -> bytes:
        offset = rng.randrange(len(content))
        return content[:offset] + rng.randbytes(3) + content[offset + 3 :]

    archives = [corrupt_bytes(make_zip_archive(members)) for _ in range(1500)]
    archives += [
        make_zip_archive(members | {name: corrupt_bytes(content)})
        for name, content in members.items()
        for _ in range(500)
    ]
    decoded_df = zone_archives.decode_archives(
        create_small_dataframe(spark, enumerate(archives), schemas.ZONE_ARCHIVES_SCHEMA)
    )
    assert len({row.release_id for row in decoded_df.collect()}) == len(archives)
