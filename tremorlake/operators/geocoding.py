"""Backfill continent and country by reverse geocoding event coordinates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tremorlake.operators.nearest import PlaceIndex

# Maps continent codes to their published names.
CONTINENTS = {
    "AF": "Africa",
    "AS": "Asia",
    "EU": "Europe",
    "NA": "North America",
    "OC": "Oceania",
    "SA": "South America",
    "AN": "Antarctica",
}

# Maps country codes to a (continent, country) pair that takes precedence over the lookup table.
COUNTRY_OVERRIDES = {"TL": ("Oceania", "Timor Leste")}

GIVEN = "given"
OVERRIDE = "override"
GEOCODED = "geocoded"
UNRESOLVED = "unresolved"


def needs_location() -> Column:
    """Return a condition that is true when continent or country is null."""
    return col("continent").isNull() | col("country").isNull()


def recode_continent(df: DataFrame) -> DataFrame:
    """Replace continent codes with full names, leaving other values unchanged."""
    return df.replace(CONTINENTS, subset="continent")


def label_places(
    places: DataFrame,
    countries: DataFrame,
    overrides: Mapping[str, tuple[str, str]] = COUNTRY_OVERRIDES,
) -> DataFrame:
    """Return each place_id with a ``label`` struct holding its continent, its country and their origin."""

    def make_label(
        continent: Column | str | None, country: Column | str | None, origin: str
    ) -> Column:
        values = {"continent": continent, "country": country, "origin": origin}
        return struct(
            *(lit(value).cast("string").alias(name) for name, value in values.items())
        )

    geocoded = make_label(col("continent_code"), col("country_name"), GEOCODED)
    label = when(col("continent_code").isNotNull(), geocoded).otherwise(
        make_label(None, None, UNRESOLVED)
    )
    for code, (continent, country) in overrides.items():
        label = when(
            col("cc") == code, make_label(continent, country, OVERRIDE)
        ).otherwise(label)
    return places.join(countries, "cc", "left").select("place_id", label.alias("label"))


@dataclass(frozen=True)
class Geocoder:
    """Reverse geocoder that assigns each row the continent and country of its nearest place, at any distance."""

    index: PlaceIndex
    labels: DataFrame

    @classmethod
    def build(
        cls,
        places: DataFrame,
        countries: DataFrame,
        overrides: Mapping[str, tuple[str, str]] = COUNTRY_OVERRIDES,
    ) -> Geocoder:
        """Build from a gazetteer (place_id, lat, lon, cc) and a lookup table (cc, country_name, continent_code)."""
        return cls(PlaceIndex.build(places), label_places(places, countries, overrides))

    def stored(self) -> Geocoder:
        """Return a copy with the index materialized, for jobs that reuse it."""
        return replace(self, index=self.index.stored())

    def with_label(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add the nearest place's ``label`` to rows that match ``condition``."""
        return self.index.join_nearest(df, self.labels, condition).drop(
            "place_rank", "place_id", "distance"
        )

    def backfill(self, df: DataFrame) -> DataFrame:
        """Fill in missing continent and country values, and record their source in ``origin``.

        If either is null, both are replaced to keep them consistent; a failed lookup leaves both null.
        """
        is_incomplete = needs_location()
        geocoded = self.with_label(df, is_incomplete).withColumns(
            {
                "continent": when(is_incomplete, col("label.continent")).otherwise(
                    col("continent")
                ),
                "country": when(is_incomplete, col("label.country")).otherwise(
                    col("country")
                ),
                "origin": when(
                    is_incomplete, coalesce("label.origin", lit(UNRESOLVED))
                ).otherwise(GIVEN),
            }
        )
        return recode_continent(geocoded.drop("label"))
