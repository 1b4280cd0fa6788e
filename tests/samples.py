"""Sample data and helpers for the tests. All rows are synthetic."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake import schemas

HEADER = (
    "title,magnitude,date_time,cdi,mmi,alert,tsunami,sig,net,nst,dmin,gap,magType,"
    "depth,latitude,longitude,location,continent,country"
)

FIRST_DELIVERY = f'''{HEADER}
r01,7.0,22-11-2022 02:03,8,7,green,1,768,us,117,0.5,17,mww,14,35.5,139.5,"Coast, ""East""",Asia,Japan
r02,7.00,22-11-2022 02:03,1,1,red,0,1,us,1,0.5,17,mww,14,35.50,139.5,x,Asia,Japan
r03,5.0,01-02-2020 03:04,1,1,green,1,1,us,1,0.5,17,mb,10,36.0,140.0,x,Asia,Japan
r04,5.0,1-2-2020 3:04,1,1,yellow,0,1,us,1,0.5,17,mb,10,36.0,140.0,x,Asia,Japan
r05,,05-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,mb,10,1.0,1.0,x,Asia,Japan
r06,6.0,,1,1,green,0,1,us,1,0.5,17,mb,10,1.0,1.0,x,Asia,Japan
r07,6.0,07-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,mb,10,N/A,1.0,x,Asia,Japan
r08,6.0,08-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,mb,10,1.0,,x,Asia,Japan
r09,0.0,not a date,1,1,green,0,1,us,1,0.5,17,mb,10,1.0,1.0,x,Asia,Japan
r10,-1.2,10-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,mb,10,1.0,1.0,x,Asia,Japan
r11,2.9,11-01-2021 00:00,,,,0,1,us,1,,,ml,10,-33.0,-71.0,,,Argentina
r12,3.0,12-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,ml,10,-8.6,125.6,x,,
r13,4.9,13-01-2021 00:00,1,1,green,1,1,us,1,0.5,17,mb,10,-77.0,166.0,x,,Somewhere
r14,6.9,14-01-2021 00:00,1,1,orange,1,1,us,1,0.5,17,mww,10,19.0,-99.0,x,NA,Mexique
r15,6.0,15-01-2021 00:00,1,1,green,0,1,us,1,0.5,17,mww,10,0.0005,100.0,x,AS,Indonesia
r16,6.25,10-03-2024 02:30,1,1,green,1,1,us,1,0.5,17,mww,10,-6.0,107.0,x,Asia,Indonesia
r17,7.5,17-01-2021 00:00,1,1,red,1,1,us,1,0.5,17,mww,10,-17.0,-179.9,x,Oceania,
'''

SECOND_DELIVERY = f"""{HEADER}
s01,2.9,11-01-2021 00:00,1,1,green,0,1,,1,0.5,17,ml,10,-33.0,-71.0,x,South America,Peru
s02,8.0,01-06-2023 12:00,9,9,red,1,999,us,1,0.5,17,mww,10,38.0,142.0,x,Asia,Japan
"""

STATS_AFTER_FIRST = [
    ("Chile", 1, 2.9, 2.9, 2.9, 0),
    ("Indonesia", 2, 6.12, 6.25, 6.0, 1),
    ("Japan", 2, 6.0, 7.0, 5.0, 1),
    ("Mexico", 1, 6.9, 6.9, 6.9, 1),
    ("Timor Leste", 1, 3.0, 3.0, 3.0, 0),
    ("Tonga", 1, 7.5, 7.5, 7.5, 1),
]

# Chile's only event is reassigned to Peru, but its existing stats row is retained.
STATS_AFTER_SECOND = [
    ("Chile", 1, 2.9, 2.9, 2.9, 0),
    ("Indonesia", 2, 6.12, 6.25, 6.0, 1),
    ("Japan", 3, 6.67, 8.0, 5.0, 2),
    ("Mexico", 1, 6.9, 6.9, 6.9, 1),
    ("Peru", 1, 2.9, 2.9, 2.9, 0),
    ("Timor Leste", 1, 3.0, 3.0, 3.0, 0),
    ("Tonga", 1, 7.5, 7.5, 7.5, 1),
]


def make_df(spark: SparkSession, records: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def places(spark: SparkSession) -> DataFrame:
    locations = [
        (35.7, 139.7, "JP"),
        (-33.4, -70.7, "CL"),
        (-8.6, 125.6, "TL"),
        (-77.8, 166.7, "ZZ"),
        (19.4, -99.1, "MX"),
        (-6.2, 106.8, "ID"),
        (-18.1, 178.4, "FJ"),
        (-21.1, -175.2, "TO"),
    ]
    records = [
        {
            "place_id": place_id,
            "lat": lat,
            "lon": lon,
            "name": f"Town {place_id}",
            "cc": cc,
        }
        for place_id, (lat, lon, cc) in enumerate(locations, 1)
    ]
    return make_df(spark, records, schemas.PLACES)


def countries(spark: SparkSession) -> DataFrame:
    """Return the country lookup table, omitting ZZ so its lookup fails and TL so only the override resolves it."""
    country_rows = [
        ("JP", "Japan", "AS"),
        ("CL", "Chile", "SA"),
        ("MX", "Mexico", "NA"),
        ("ID", "Indonesia", "AS"),
        ("FJ", "Fiji", "OC"),
        ("TO", "Tonga", "OC"),
    ]
    return make_df(
        spark,
        [dict(zip(schemas.COUNTRIES.names, row)) for row in country_rows],
        schemas.COUNTRIES,
    )


def report(report_id: int, day: int = 1, **overrides) -> dict:
    """Build a valid report ingested on the given day of March 2025."""
    return {
        "report_id": report_id,
        "ingest_timestamp": datetime(2025, 3, day),
        "title": f"report {report_id}",
        "magnitude": 5.0,
        "date_time": "01-02-2020 03:04",
        "latitude": 36.0,
        "longitude": 140.0,
        "continent": "Asia",
        "country": "Japan",
    } | overrides


def make_event(event_id: str, **overrides) -> dict:
    """Build an event record as stored in the silver table."""
    return {
        "id": event_id,
        "magnitude": 5.0,
        "date_time": datetime(2020, 2, 1, 3, 4),
        "latitude": 36.0,
        "longitude": 140.0,
        "alert": "not available",
    } | overrides


def write_csv_files(directory: Path, **contents: str) -> str:
    """Write each keyword argument to ``<name>.csv`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(directory)


def unregister_tables(spark: SparkSession, *table_names: str) -> None:
    """Drop keyed tables from the catalog but keep their files, simulating a new Spark application."""
    for name in table_names:
        spark.sql(f"DROP VIEW {name}")
        spark.sql(f"DROP TABLE {name}_parts")


def overwrite_bronze(spark: SparkSession, bronze_dir: Path, reports: list[dict]) -> str:
    """Overwrite a bronze directory with the given reports and return its path."""
    make_df(spark, reports, schemas.REPORTS).coalesce(1).write.mode(
        "overwrite"
    ).parquet(str(bronze_dir))
    return str(bronze_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples with nulls last, optionally selecting only the given columns."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def km_between(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_term = math.sin(math.radians(lat_b - lat_a) / 2) ** 2
    lon_term = math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))
