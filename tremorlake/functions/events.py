"""Column expressions for event IDs and magnitude classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, floor, md5, when

from tremorlake.functions.numbers import shortest_text
from tremorlake.functions.times import format_event_time

# Magnitude class labels as published ('light' is lowercase), and their lower bounds.
MINOR, LIGHT, MODERATE, STRONG = MAGNITUDE_CLASSES = (
    "Minor",
    "light",
    "Moderate",
    "Strong",
)
LIGHT_FROM = 3.0
MODERATE_FROM = 5.0
STRONG_FROM = 7.0

# Larger values indicate a misplaced decimal point.
MAX_PLAUSIBLE_MAGNITUDE = 10.0

# Alert levels in ascending order of severity, and the value stored for events without an alert.
ALERT_LEVELS = ("green", "yellow", "orange", "red")
NO_ALERT = "not available"


def event_id(time_col: str = "date_time") -> Column:
    """Return the hex MD5 of ``magnitude|yyyy-MM-dd HH:mm|latitude|longitude``. ``time_col`` holds the parsed time."""
    magnitude, latitude, longitude = map(
        shortest_text, ("magnitude", "latitude", "longitude")
    )
    return md5(
        concat_ws("|", magnitude, format_event_time(time_col), latitude, longitude)
    )


def magnitude_class(magnitude: Column) -> Column:
    """Map a magnitude to its published class label."""
    return (
        when(magnitude < LIGHT_FROM, MINOR)
        .when(magnitude < MODERATE_FROM, LIGHT)
        .when(magnitude < STRONG_FROM, MODERATE)
        .otherwise(STRONG)
    )


def magnitude_tenths(magnitude: Column) -> Column:
    """Convert a magnitude to an integer number of tenths, rounding half up."""
    return floor(magnitude * 10 + 0.5).cast("int")
