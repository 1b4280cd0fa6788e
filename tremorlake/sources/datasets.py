"""Access to the input tables, each stored as a Parquet file or folder named after the table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.sources.parquet import read_parquet


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    @property
    def reports_path(self) -> str:
        """Path of the raw reports. They use the bronze layout, so the silver job can read them in place."""
        return self.path("quake_reports")

    @cached_property
    def reports(self) -> DataFrame:
        """Raw reports: report_id, the source columns and the ingest_timestamp of their delivery."""
        return read_parquet(self.spark, self.reports_path, schemas.REPORTS)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """The archive of delivered CSV files: file_id, line_no and line_text."""
        return read_parquet(self.spark, self.path("quake_csv_lines"), schemas.CSV_LINES)

    @cached_property
    def catalog(self) -> DataFrame:
        """Snapshot of the silver table from previous loads."""
        return read_parquet(self.spark, self.path("quake_catalog"), schemas.SILVER)

    @cached_property
    def bulletin(self) -> DataFrame:
        """Solutions from seismic network bulletins, which are not in silver: solution_id and the source columns."""
        return read_parquet(self.spark, self.path("quake_bulletin"), schemas.BULLETIN)

    @cached_property
    def places(self) -> DataFrame:
        """The gazetteer: place_id, lat, lon, name, admin1 and cc."""
        return read_parquet(self.spark, self.path("places"), schemas.PLACES)

    @cached_property
    def place_updates(self) -> DataFrame:
        """Gazetteer change records: update_id, the place columns and the ``removed`` flag."""
        return read_parquet(
            self.spark, self.path("place_updates"), schemas.PLACE_UPDATES
        )

    @cached_property
    def countries(self) -> DataFrame:
        """Lookup table mapping cc to country_name and continent_code."""
        return read_parquet(self.spark, self.path("countries"), schemas.COUNTRIES)
