"""Schema definitions for the input tables and the star schema."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def schema_to_dict(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types. The inverse of `make_schema`, used to derive one schema from another."""
    return {field.name: field.dataType for field in schema}


AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
MEASURE_COLUMNS = ("trip_distance", *AMOUNT_COLUMNS)
TRIP_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# The 19 columns of a published trip file, in file order.
_TRIP_FIELDS = dict(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
)
_NARROW_TRIP_FIELDS = _TRIP_FIELDS | dict.fromkeys(MEASURE_COLUMNS, FLOAT)

TRIP_COLUMNS = tuple(_TRIP_FIELDS)
TRIP_FILE_SCHEMA = make_schema(**_TRIP_FIELDS)
NARROW_TRIP_SCHEMA = make_schema(**_NARROW_TRIP_FIELDS)
OPERATIONAL_TRIP_SCHEMA = make_schema(**_NARROW_TRIP_FIELDS | dict(vendorid=SHORT))

RAW_TRIPS_SCHEMA = make_schema(file_month=DATE, **_TRIP_FIELDS)
REISSUED_TRIPS_SCHEMA = make_schema(file_month=DATE, issue_no=INT, **_TRIP_FIELDS)
BRONZE_TRIPS_SCHEMA = make_schema(month=DATE, **_TRIP_FIELDS)
SOURCE_TRIPS_SCHEMA = make_schema(
    trip_id=LONG, **schema_to_dict(OPERATIONAL_TRIP_SCHEMA)
)
TRIP_FEED_SCHEMA = make_schema(
    message_id=LONG, received_at=TIMESTAMP, **schema_to_dict(RAW_TRIPS_SCHEMA)
)
TRIP_CSV_LINES_SCHEMA = make_schema(file_path=STRING, line_no=LONG, line_text=STRING)

RINGS_TYPE = ArrayType(ArrayType(make_schema(x=DOUBLE, y=DOUBLE)))
ZONE_LOOKUP_SCHEMA = make_schema(
    locationid=INT, borough=STRING, zone=STRING, service_zone=STRING
)
SHAPE_ATTRIBUTES_SCHEMA = make_schema(
    objectid=LONG,
    shape_leng=DOUBLE,
    shape_area=DOUBLE,
    zone=STRING,
    locationid=INT,
    borough=STRING,
)
ZONE_SHAPES_SCHEMA = make_schema(
    **schema_to_dict(SHAPE_ATTRIBUTES_SCHEMA), rings=RINGS_TYPE, crs=STRING
)
ZONE_CSV_FILES_SCHEMA = make_schema(release_id=LONG, csv_text=STRING)
ZONE_ARCHIVES_SCHEMA = make_schema(release_id=LONG, zip_bytes=BINARY)

# The 20 columns of the fact table, in published order.
FACT_SCHEMA = make_schema(
    trip_key=STRING,
    vendor=STRING,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    passenger_count=INT,
    trip_distance=FLOAT,
    trip_duration=DOUBLE,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    ratecode=STRING,
    payment_type=STRING,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    improvement_surcharge=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    total_amount=FLOAT,
    congestion_surcharge=FLOAT,
    airport_fee=FLOAT,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
MONTHLY_FACT_SCHEMA = make_schema(**schema_to_dict(FACT_SCHEMA), month=DATE)
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

ZONES_SCHEMA = make_schema(location_id=INT, borough=STRING, zone=STRING)
DIM_LOCATIONS_SCHEMA = make_schema(
    **schema_to_dict(ZONES_SCHEMA),
    shape_length=FLOAT,
    shape_area=FLOAT,
    longitude=FLOAT,
    latitude=FLOAT,
)
