"""Helpers for event timestamps, which are timezone-naive. Nothing here depends on the session time zone.

``date_format``, ``unix_timestamp`` and ``timestampdiff`` are deliberately avoided: they convert through the
session time zone and shift timestamps that fall in a daylight-saving gap, which would change the event ID.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Durations in microseconds, the unit of epoch_micros.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The source format is day, month, year, hour and minute, with optional zero padding. Most values are padded
# and take a fast path that reorders them to year-first by position, which halves the parsing time.
_ZERO_PADDED_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?):(\d\d?)\z"


def parse_event_time(name: str = "date_time") -> Column:
    """Parse a ``d-M-yyyy H:m`` string, returning null for other formats and for invalid dates or times."""
    return expr(f"""
        try_cast(
            CASE WHEN {name} RLIKE r'{_ZERO_PADDED_PATTERN}'
                 THEN concat(substr({name}, 7, 4), substr({name}, 3, 4), substr({name}, 1, 2), substr({name}, 11))
                 WHEN {name} RLIKE r'{_DAY_FIRST_PATTERN}'
                 THEN regexp_replace({name}, r'{_DAY_FIRST_PATTERN}', '$3-$2-$1 $4:$5') END
            AS timestamp_ntz)""")


def format_event_time(name: str = "date_time") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return expr(f"substring_index(string({name}), ':', 2)")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a wall-clock time, ignoring any time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def epoch_micros(name: str = "date_time") -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours long."""
    return expr(
        f"bigint(cast({name} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * {SECOND})"
    )


def time_bucket(micros: str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket. Floor division keeps it correct before 1970."""
    return expr(f"(({micros}) - pmod({micros}, {bucket_micros})) div {bucket_micros}")
