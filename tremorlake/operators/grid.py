"""Spatiotemporal bucketing that turns a proximity join into an equi-join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence, xxhash64

from tremorlake.functions.sphere import EARTH_RADIUS_KM
from tremorlake.functions.times import time_bucket


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands split into cells about ``cell_km`` wide, with time slots of ``slot`` microseconds.

    Input rows need a valid latitude and longitude and, unless ``slot`` is None, a ``time`` in microseconds.
    """

    cell_km: float
    slot: int | None = None

    def home(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` that contains each row."""
        band = self._band("latitude")
        slots = [time_bucket("time", self.slot)] if self.slot else []
        return df.withColumn(
            "bucket",
            xxhash64(expr(self._address(band, self._cell(band, "longitude"))), *slots),
        )

    def around(
        self,
        df: DataFrame,
        km: float | str,
        start_offset: int | str = 0,
        end_offset: int | str = 0,
    ) -> DataFrame:
        """Explode each row into one row per ``bucket`` within ``km`` of it and within its time window.

        The window runs from ``time + start_offset`` to ``time + end_offset``. The distance and both offsets can
        be numbers or column names. Any point in range matches the row in exactly one bucket, including across
        the poles and the antimeridian.
        """
        angle = f"(double({km}) / {EARTH_RADIUS_KM}D + 1e-9)"
        south = f"greatest(latitude - degrees({angle}), -90D)"
        north = f"least(latitude + degrees({angle}), 90D)"
        near_pole = f"abs(latitude) + degrees({angle}) >= 89.9D"
        half_width = f"if({near_pole}, 180D, degrees(asin(sin({angle}) / cos(radians(latitude)))))"
        west = self._cell("_band", "longitude - _width")
        east = f"least({self._cell('_band', 'longitude + _width')}, {west} + {self._cells_in('_band')} - 1)"
        bands = f"explode(sequence({self._band(south)}, {self._band(north)})) AS _band"
        exploded = df.selectExpr("*", f"{half_width} AS _width").selectExpr("*", bands)
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({west}, {east})) AS _cell"
        )
        key_parts = [expr(self._address("_band", "_cell"))]
        if self.slot:
            first, last = (
                time_bucket(f"time + {offset}", self.slot)
                for offset in (start_offset, end_offset)
            )
            exploded = exploded.withColumn("_slot", explode(sequence(first, last)))
            key_parts.append("_slot")
        return exploded.withColumn("bucket", xxhash64(*key_parts)).drop(
            "_width", "_band", "_cell", "_slot"
        )

    @property
    def _bands(self) -> int:
        return math.ceil(math.pi * EARTH_RADIUS_KM / self.cell_km)

    def _band(self, latitude: str) -> str:
        return f"floor(({latitude} + 90) * {self._bands / 180}D)"

    def _cells_in(self, band: str) -> str:
        return f"greatest(floor(sin(({band} + 0.5D) * {math.pi / self._bands}D) * {2 * self._bands}), 1)"

    def _cell(self, band: str, longitude: str) -> str:
        return f"floor(({longitude} + 180) / 360 * {self._cells_in(band)})"

    def _address(self, band: str, cell: str) -> str:
        return f"{band} * {2 * self._bands} + pmod({cell}, {self._cells_in(band)})"
