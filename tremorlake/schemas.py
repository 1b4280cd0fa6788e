"""Schema definitions for all layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and ``columns``. A repeated name keeps its position and takes the last type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Required columns of a delivery, in table order.
SOURCE = build_schema(
    title=TEXT,
    magnitude=DOUBLE,
    date_time=TEXT,
    cdi=DOUBLE,
    mmi=DOUBLE,
    alert=TEXT,
    tsunami=INT,
    sig=INT,
    net=TEXT,
    nst=INT,
    dmin=DOUBLE,
    gap=DOUBLE,
    mag_type=TEXT,
    depth=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    location=TEXT,
    continent=TEXT,
    country=TEXT,
)
SOURCE_COLUMNS = tuple(SOURCE.names)
DOUBLE_COLUMNS = tuple(field.name for field in SOURCE if field.dataType == DOUBLE)
INT_COLUMNS = tuple(field.name for field in SOURCE if field.dataType == INT)
NUMERIC_COLUMNS = DOUBLE_COLUMNS + INT_COLUMNS

# Maps CSV header names to table column names where they differ.
RENAMED_COLUMNS = {"magType": "mag_type"}

# Natural key of an event. It includes magnitude, so a revised magnitude creates a new event.
NATURAL_KEY = ("magnitude", "date_time", "latitude", "longitude")

# A delivery is identified by its ingest timestamp and, for file-based deliveries, its source file.
DELIVERY = build_schema(ingest_timestamp=TIME, file_id=LONG, source_file=TEXT)

_FILE_METADATA = build_schema(
    source_file=TEXT, file_id=LONG, missing_columns=TEXT, ingest_timestamp=TIME
)
FILE_STATUS = build_schema(_FILE_METADATA, status=TEXT, reason=TEXT, record_count=LONG)
BRONZE = build_schema(
    SOURCE, _FILE_METADATA, line_no=LONG, extra_columns=MapType(TEXT, TEXT)
)
REPORTS = build_schema(build_schema(report_id=LONG), SOURCE, ingest_timestamp=TIME)
SILVER = build_schema(build_schema(id=TEXT), SOURCE, date_time=TIME)
BULLETIN = build_schema(build_schema(solution_id=LONG), SOURCE, date_time=TIME)
GOLD_DETAIL = build_schema(SILVER, mag_class=TEXT)
COUNTRY_STATS = build_schema(
    country=TEXT,
    eq_count=LONG,
    avg_magnitude=DOUBLE,
    max_magnitude=DOUBLE,
    min_magnitude=DOUBLE,
    tsunami_count=LONG,
)

CSV_LINES = build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)
PLACES = build_schema(
    place_id=LONG, lat=DOUBLE, lon=DOUBLE, name=TEXT, admin1=TEXT, cc=TEXT
)
PLACE_UPDATES = build_schema(
    build_schema(update_id=LONG), PLACES, removed=BooleanType()
)
COUNTRIES = build_schema(cc=TEXT, country_name=TEXT, continent_code=TEXT)
