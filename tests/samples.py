"""Builders for small test inputs. All trips, zones, files and corrupted text are synthetic."""

import io
import math
import random
import struct
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.operators.trips import clean_trips
from tripmart.sources.inputs import INPUT_SCHEMAS
from tripmart.workspace import create_small_dataframe

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))

_EARLY_ID_COLUMNS = ("vendorid", "pulocationid", "dolocationid", "payment_type")
_EARLY_STRING_COLUMNS = (
    *_EARLY_ID_COLUMNS,
    *schemas.TRIP_TIME_COLUMNS,
    "tolls_amount",
    "airport_fee",
)
EARLY_TRIPS_SCHEMA = schemas.make_schema(
    **schemas.schema_to_dict(schemas.RAW_TRIPS_SCHEMA)
    | dict.fromkeys(_EARLY_STRING_COLUMNS, schemas.STRING)
    | dict.fromkeys(("passenger_count", "ratecodeid"), schemas.DOUBLE)
)
TABLE_SCHEMAS = INPUT_SCHEMAS | {"early_trips": EARLY_TRIPS_SCHEMA}

LOOKUP_HEADER = "LocationID,Borough,Zone,service_zone"
DEGREES_WKT = (
    'GEOGCS["Degrees",DATUM["Test",SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
    'UNIT["Degree",0.0174532925199433]]'
)


def make_trip(
    pickup_time: str | datetime = "2024-01-05 10:00:00",
    minutes: float = 10,
    **overrides,
) -> dict:
    """Build a valid raw trip whose `file_month` is its pickup month, then apply the column overrides."""
    pickup = (
        datetime.fromisoformat(pickup_time)
        if isinstance(pickup_time, str)
        else pickup_time
    )
    row = dict(
        file_month=pickup.date().replace(day=1),
        vendorid=1,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + timedelta(minutes=minutes),
        passenger_count=1,
        trip_distance=2.0,
        ratecodeid=1,
        store_and_fwd_flag="N",
        pulocationid=1,
        dolocationid=2,
        payment_type=1,
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0)
        | dict(fare_amount=9.0, tip_amount=1.5, total_amount=10.5),
    )
    return row | overrides


def make_df(
    spark: SparkSession,
    rows: Sequence[dict],
    schema: StructType = schemas.RAW_TRIPS_SCHEMA,
) -> DataFrame:
    """Build a DataFrame from dictionaries. Timestamps are in UTC and missing columns are null."""
    return create_small_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def make_facts_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Build a fact DataFrame by cleaning the given raw trips."""
    return clean_trips(make_df(spark, trips))


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Write a single Parquet file with timezone-naive timestamps."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema, timestamp_utc=False)),
        path,
    )


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_square_ring(
    x: float, y: float, side: float, *, hole: bool = False
) -> list[dict]:
    """Build a closed square ring starting at its lower-left corner: clockwise, or counterclockwise for a hole."""
    corners = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    return [
        dict(x=float(corner_x), y=float(corner_y))
        for corner_x, corner_y in (corners[::-1] if hole else corners)
    ]


def shape(locationid: int | None, rings: list | None, **overrides) -> dict:
    """Build a zone feature in EPSG:4326, with a name derived from its location ID."""
    name_fields = dict(zone=f"Zone {locationid}", borough="North")
    numeric_fields = dict(objectid=1, shape_leng=4.0, shape_area=1.0)
    return (
        dict(locationid=locationid, rings=rings, crs="EPSG:4326")
        | name_fields
        | numeric_fields
        | overrides
    )


def make_lookup_row(locationid: int | None, **overrides) -> dict:
    """Build the zone lookup row that matches the feature returned by `shape`."""
    return (
        dict(
            locationid=locationid,
            borough="North",
            zone=f"Zone {locationid}",
            service_zone="Hail",
        )
        | overrides
    )


def make_conic_wkt(
    unit: float = 1.0, geographic_wkt: str = DEGREES_WKT, **parameters: float
) -> str:
    """Build the well-known text (WKT) of a Lambert conformal conic projection."""
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["Conic",{geographic_wkt},PROJECTION["Lambert_Conformal_Conic"],{parameters_wkt}UNIT["Unit",{unit}]]'


def make_shapefile_members(
    features: Sequence[dict], prj: str | None = DEGREES_WKT, kind: int = 5
) -> dict[str, bytes]:
    """Build the component files of a shapefile, keyed by archive path."""
    records = b""
    for record_number, feature in enumerate(features, start=1):
        content = struct.pack("<i", 0)
        if rings := feature["rings"]:
            *ring_offsets, point_count = accumulate(map(len, rings), initial=0)
            content = struct.pack(
                f"<i32xii{len(rings)}i", kind, len(rings), point_count, *ring_offsets
            )
            content += b"".join(
                struct.pack("<dd", point["x"], point["y"])
                for ring in rings
                for point in ring
            )
        records += struct.pack(">ii", record_number, len(content) // 2) + content
    shp = (
        struct.pack(">i20xi", 9994, 50 + len(records) // 2)
        + struct.pack("<ii64x", 1000, kind)
        + records
    )

    field_names = [
        "OBJECTID",
        "Shape_Leng",
        "note",
        "Shape_Area",
        "ZONE",
        "LocationID",
        "borough",
    ]
    field_width = 30
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(features),
        33 + 32 * len(field_names),
        1 + field_width * len(field_names),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", field_width)
            for name in field_names
        )
        + b"\r"
    )
    for feature in features:
        values = (feature.get(name.lower()) for name in field_names)
        dbf += b" " + b"".join(
            ("" if value is None else str(value)).encode().ljust(field_width)
            for value in values
        )
    return {"area/zones.shp": shp, "area/zones.DBF": dbf} | (
        {"area/zones.prj": prj.encode()} if prj else {}
    )


def make_zip_archive(members: dict[str, bytes]) -> bytes:
    """Build an in-memory zip archive of the given files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all input tables with many ties, duplicates, nulls, extreme values and timestamps on period boundaries."""
    rng = random.Random(seed)
    raw_trips = _make_edge_case_trips(rng, 900)
    reissued_trips = [
        row
        | dict(issue_no=issue_no)
        | rng.choice([{}, {}, {}, dict(total_amount=7.25), dict(trip_distance=8.0)])
        | invalid_values
        for month, issue_no, invalid_values in (
            (JANUARY, 2, {}),
            (JANUARY, 5, {}),
            (MARCH, 2, {}),
            (MARCH, 3, dict(extra=None)),
        )
        for row in raw_trips
        if row["file_month"] == month and rng.random() < 0.6
    ]
    reissued_trips.append(make_trip("2024-06-02 08:00:00", issue_no=2))
    source_trips = (
        [row for row in raw_trips if row["file_month"] == APRIL and rng.random() < 0.9]
        + raw_trips[:40]
        + raw_trips[-30:]
    )
    return dict(
        raw_trips=raw_trips,
        reissued_trips=reissued_trips,
        early_trips=_make_early_trips(rng),
        source_trips=[
            row | dict(trip_id=index**5 - 40) for index, row in enumerate(source_trips)
        ],
        trip_csv_lines=_make_csv_lines(),
        trip_feed=_make_messages(rng, raw_trips),
        **_make_edge_case_zones(),
    )


def _make_messages(rng: random.Random, trips: list[dict]) -> list[dict]:
    def sample_received_at(row: dict) -> datetime:
        sent_at = row["tpep_dropoff_datetime"] or datetime(2024, 1, 1)
        return sent_at + timedelta(
            seconds=rng.choice([-600, 0, 0, 0.5, 1500, 3000, 3600, 86400, 10**6])
        )

    return [
        row | dict(message_id=2**33 - index, received_at=sample_received_at(row))
        for index, row in enumerate(trips)
    ]


def _make_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    base_times = [
        "2023-11-20 17:00",
        "2024-01-01",
        "2024-01-08",
        "2024-01-29",
        "2024-02-01",
        "2024-02-05",
        "2024-03-01",
    ]
    base_times += [
        "2024-03-10 02:30",
        "2024-03-11 02:00",
        "2024-04-01",
        "2024-04-16 17:00",
        "2024-04-30 23:50",
    ]
    offsets = [
        -1800,
        -600,
        -300.000001,
        -300,
        -150,
        -1,
        0,
        0,
        0.5,
        150,
        300,
        1500,
        1800,
        3600.000001,
        86400,
    ]
    edge_case_values = {
        "vendorid": [0, 3],
        "passenger_count": [-1, 256, 2**31 - 1],
        "ratecodeid": [0, 6, 99],
        "store_and_fwd_flag": ["Y", "", " y ", 'a,"b"\r\nc\\'],
        "pulocationid": [-5, 999, 2**31 - 1],
        "dolocationid": [0, -(2**31)],
        "payment_type": [0, 5, 7],
        "trip_distance": [0.0, -0.0, -1e-60, math.nan, math.inf, 1e6],
        "fare_amount": [0.0, -1.0, math.nan, math.inf, 950.0],
        "tip_amount": [-0.0, 0.01],
        "total_amount": [0.0, 1e-4, 10.5000000001, -10.5],
        "airport_fee": [-0.01, math.nan],
        "congestion_surcharge": [2.5],
        **dict.fromkeys(
            schemas.TRIP_TIME_COLUMNS,
            [datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(2088, 1, 1)],
        ),
    }
    rows = []
    for _ in range(count):
        row = make_trip(
            datetime.fromisoformat(rng.choice(base_times))
            + timedelta(seconds=rng.choice(offsets)),
            rng.choice([-1, 0, 2.5, 5, 5, 10, 10.001, 30, 1440, 3000]),
            vendorid=rng.randint(1, 2),
            passenger_count=rng.randint(0, 5),
            trip_distance=rng.choice([0.5, 1.1, 2.0, 2.01, 7.3]),
            ratecodeid=rng.choice([1, 1, 1, 2]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4]),
            dolocationid=rng.choice([1, 2, 2, 3, 5, 6]),
            payment_type=rng.randint(1, 2),
            fare_amount=rng.choice([9.0, 9.0, 9.0, 9.5, 8.2, 40.0]),
            tip_amount=rng.choice([0.0, 1.5]),
        )
        column = rng.choice(list(edge_case_values))
        overrides = rng.choice(
            [
                {},
                {column: None},
                *({column: rng.choice(edge_case_values[column])} for _ in range(2)),
            ]
        )
        refund = dict(
            total_amount=-10.5,
            payment_type=rng.randint(3, 4),
            file_month=rng.choice([JANUARY, APRIL]),
        )
        rows += rng.choice(
            [
                [row],
                [row | overrides],
                [row, row | overrides],
                [row | overrides, row | overrides | refund],
            ]
        )
    for total in (math.nan, 1e7, 3.357311e7):
        rows.append(
            make_trip("2023-11-23 09:00:00", total_amount=total, tip_amount=math.nan)
        )
    rows.append(make_trip("2023-11-24 09:00:00", total_amount=math.inf, vendorid=2))
    rows.append(make_trip("2023-09-09 09:00:00", airport_fee=None))
    rows += [row | dict(file_month=FEBRUARY) for row in rows[:30]]
    rows += [make_trip("2024-04-02 12:00:00")] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_early_trips(rng: random.Random) -> list[dict]:
    raw_values_by_column = {
        "vendorid": [" 1", "+2 ", "002", "1.0", "", "ORB", None],
        "tpep_pickup_datetime": [
            "2023-07-05T09:00:00.25",
            " 2023-07-05 09:00:00 ",
            "2023-07-32 09:00:00",
            "2023-07-05",
        ],
        "pulocationid": ["?", "007", "-3", "99999999999"],
        "payment_type": ["CARD", "+1", "9", ""],
        "tolls_amount": [
            "6.85e0",
            ".5",
            "5.",
            " 6.85 ",
            "6,85",
            "$6.85",
            "7d",
            "NaN",
            "-0.01",
        ],
        "passenger_count": [-0.5, 2.9, math.nan, 1e12],
        "ratecodeid": [6.5, 0.9, math.inf],
    }
    base_row = make_trip("2023-07-05 09:30:00", passenger_count=1.0, ratecodeid=1.0)
    base_row |= {column: str(base_row[column]) for column in _EARLY_STRING_COLUMNS}
    rows = [
        base_row | {column: value}
        for column, values in raw_values_by_column.items()
        for value in values
    ]
    return [base_row, *rows, *rng.sample(rows, 8)]


def _make_csv_lines() -> list[dict]:
    header = ",".join(schemas.TRIP_COLUMNS)
    valid_line = "2,2024-05-01 08:00:00,2024-05-01 08:20:00,1,2.5,1,N,35,102,1,18.2,0,0.5,2.22,0,1,21.92,2.5,0"
    lines = [
        header,
        valid_line,
        "",
        None,
        valid_line,
        header,
        ",".join(f'"{field}"' for field in valid_line.split(",")),
        valid_line + ",surplus," + "x" * 6000,
        "1.0,2024-05-02T08:00:00.000250,2024-05-32 08:00:00,1.5,n/a,99.0,Yes",
        '70000,,"",-1,1e2,+3,"""a"",b",7,8,9,NaN,"1,5",7d,.5,,,-3.25',
        "#,,,,,,é",
    ]
    files = {
        "b/yellow.csv": lines,
        "B/yellow.csv": lines[:5],
        "é/yellow.csv": lines[:2],
        "yellow_empty.csv": lines[:1],
    }
    files |= {"green.csv": lines, "Yellow.csv": lines[:2]}
    return [
        dict(file_path=path, line_no=line_no, line_text=text)
        for path, file_lines in files.items()
        for line_no, text in reversed(list(enumerate(file_lines, start=1)))
    ]


def _make_edge_case_zones() -> dict[str, list[dict]]:
    shapes = [
        shape(1, [make_square_ring(0, 0, 1)]),
        shape(1, [make_square_ring(0, 0, 1)]),
        shape(1, [make_square_ring(8, 8, 2)], shape_area=4.0),
        shape(
            2, [make_square_ring(1, 0, 1), make_square_ring(5, 5, 0.5)], borough="South"
        ),
        shape(
            3,
            [make_square_ring(2, 1, 4), make_square_ring(3, 2, 1, hole=True)],
            zone="Zone 1",
            borough="South",
            shape_area=0.0,
        ),
        shape(4, [make_square_ring(3, 2, 1)], zone="Café "),
        shape(5, [make_square_ring(990000, 200000, 3000)], crs="EPSG:2263"),
        shape(6, [make_square_ring(0, 1, 1)], crs="EPSG:32618"),
        shape(7, None),
        shape(8, []),
        shape(9, [make_square_ring(7, 7, 0)]),
        shape(10, [make_square_ring(0, -1, 1)], zone="Elsewhere"),
        shape(11, [make_square_ring(0, 0, 1)], shape_leng=None),
        shape(None, [make_square_ring(-1, 0, 1)], crs=None),
        shape(-1, None),
    ]
    lookup_rows = [
        make_lookup_row(location_id)
        for location_id in (1, 1, 5, 6, 7, 9, 10, 11, 12, None)
    ] + [
        make_lookup_row(2, borough="South"),
        make_lookup_row(2, borough="South", service_zone=""),
        make_lookup_row(3, borough="South", zone="Zone 1"),
        make_lookup_row(4, zone="CAFÉ"),
        make_lookup_row(-2, service_zone=None),
    ]
    csv_texts = [
        f"{LOOKUP_HEADER}\n1,North,Zone 1,Hail\n\n1000,North,Zone 1000,Hail\n1000,North,Zone 1000,Call",
        f'{LOOKUP_HEADER}\r\n"1000","North","Zone 1000","a, ""b""\nc"\r\n,, x ,""\r\n',
        f"{LOOKUP_HEADER}\n2,North,Zone 2,Hail\nZ-1,North,Zone 3,Hail\n",
        "<html>Try again, later</html>",
        None,
        f"{LOOKUP_HEADER}\n5,North,zone 5,Hail\n",
    ]
    archives = [
        make_zip_archive(
            make_shapefile_members(
                [
                    shape(1, [make_square_ring(20, 20, 2)]),
                    shape(1000, [make_square_ring(30, 30, 2)]),
                    shape(None, None),
                ]
            )
        ),
        make_zip_archive(
            make_shapefile_members(
                [
                    shape(1000, [make_square_ring(40, 40, 2)]),
                    shape(1000, [make_square_ring(50, 50, 2)]),
                ]
            )
        ),
        make_zip_archive(
            make_shapefile_members([shape(2, [make_square_ring(0, 0, 2)])])
        ),
        b"not a zip",
        None,
        make_zip_archive(
            make_shapefile_members([shape(5, [make_square_ring(0, 0, 2)])])
        ),
        make_zip_archive(
            make_shapefile_members([shape(3, [make_square_ring(0, 0, 2)])], prj=None)
        ),
    ]
    return dict(
        zone_lookup=lookup_rows,
        zone_shapes=[
            feature | dict(objectid=object_id)
            for object_id, feature in enumerate(shapes)
        ],
        zone_csv_files=[
            dict(release_id=release_id, csv_text=text)
            for release_id, text in enumerate(csv_texts, start=1)
        ],
        zone_archives=[
            dict(release_id=release_id, zip_bytes=content)
            for release_id, content in enumerate(archives, start=1)
        ],
    )
