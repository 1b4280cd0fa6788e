"""DuckDB SQL fragments shared by the reference queries that validate the Spark results.

These are independent, brute-force implementations of the rules. They reuse only column names from the Spark code.
"""

from __future__ import annotations

from tremorlake.schemas import DOUBLE, INT, SOURCE, SOURCE_COLUMNS, TEXT

COLUMNS = ", ".join(SOURCE_COLUMNS)
KEY = "magnitude, date_time, latitude, longitude"
HAS_NATURAL_KEY = "magnitude IS NOT NULL AND date_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
MAG_CLASS = """CASE WHEN magnitude < 3 THEN 'Minor' WHEN magnitude < 5 THEN 'light'
    WHEN magnitude < 7 THEN 'Moderate' ELSE 'Strong' END"""
EVENT_TIME = r"""CASE WHEN regexp_full_match(date_time, '\d\d?-\d\d?-\d{4} (\d|[01]\d|2[0-3]):[0-5]?\d')
    AND date_time NOT LIKE '%-0000 %' THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END"""

_FINITE_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({field.name}) THEN {field.name} END AS {field.name}"
    for field in SOURCE
    if field.dataType == DOUBLE
)
CATALOG_CTE = f"catalog AS (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM quake_catalog)"
COMBINED_CATALOG = f"""(
    SELECT id, {COLUMNS} FROM quake_catalog
    UNION ALL SELECT 'bulletin-' || solution_id, {COLUMNS} FROM quake_bulletin)"""
MISSING_TOKENS = """[
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A',
    '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']"""
REPORTS_CTE = f"reports AS (SELECT * REPLACE ({_FINITE_COLUMNS}), {EVENT_TIME} AS event_time FROM quake_reports)"


def over(query: str, relation: str) -> str:
    """Rewrite ``query`` to read from ``relation`` instead of ``quake_catalog``."""
    return query.replace("quake_catalog", relation)


def event_id_sql(time_col: str) -> str:
    """Build the event ID expression, using the parsed timestamp in ``time_col``."""
    return f"md5(magnitude || '|' || strftime({time_col}, '%Y-%m-%d %H:%M') || '|' || latitude || '|' || longitude)"


def continent_name_sql(code_col: str) -> str:
    """Build an expression that maps continent codes to names and leaves other values unchanged."""
    return f"""CASE {code_col} WHEN 'AF' THEN 'Africa' WHEN 'AS' THEN 'Asia' WHEN 'EU' THEN 'Europe'
        WHEN 'NA' THEN 'North America' WHEN 'OC' THEN 'Oceania' WHEN 'SA' THEN 'South America'
        WHEN 'AN' THEN 'Antarctica' ELSE {code_col} END"""


def km(
    left: str, right: str, lat_col: str = "latitude", lon_col: str = "longitude"
) -> str:
    """Build an expression for the haversine distance in km between the table aliases ``left`` and ``right``.

    ``lat_col`` and ``lon_col`` name the coordinate columns of ``right``.
    """
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({right}.{lat_col} - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.{lat_col}))
        * pow(sin(radians({right}.{lon_col} - {left}.longitude) / 2), 2))))"""


def nearest_place_sql(points: str, places: str = "places") -> str:
    """Build a subquery that finds the nearest place to each distinct position in ``points`` using a cross join."""
    squared_distance = (
        "(latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)"
    )
    return f"""(
        SELECT latitude, longitude, sqrt(least_square) AS distance_deg, place_id, name AS place_name, admin1, cc
        FROM (
            SELECT latitude, longitude, min({squared_distance}) AS least_square
            FROM (SELECT DISTINCT latitude, longitude FROM {points}), {places} GROUP BY ALL
        ), {places} WHERE {squared_distance} <= least_square
        QUALIFY place_id = min(place_id) OVER (PARTITION BY latitude, longitude))"""


def backfill_location_sql(table: str) -> str:
    """Build a subquery that backfills continent and country in ``table`` and records their source in ``origin``."""
    return f"""(
        SELECT * EXCLUDE (found_code, found_name) REPLACE (
            CASE origin WHEN 'given' THEN {continent_name_sql("continent")} WHEN 'override' THEN 'Oceania'
                WHEN 'geocoded' THEN {continent_name_sql("found_code")} END AS continent,
            CASE origin WHEN 'given' THEN country WHEN 'override' THEN 'Timor Leste'
                WHEN 'geocoded' THEN found_name END AS country)
        FROM (
            SELECT r.*, continent_code AS found_code, country_name AS found_name,
                CASE WHEN continent IS NOT NULL AND country IS NOT NULL THEN 'given' WHEN cc = 'TL' THEN 'override'
                    WHEN continent_code IS NOT NULL THEN 'geocoded' ELSE 'unresolved' END AS origin
            FROM {table} r
            LEFT JOIN {nearest_place_sql(f"{table} WHERE continent IS NULL OR country IS NULL")} USING (latitude, longitude)
            LEFT JOIN countries USING (cc)))"""


def country_stats_sql(events: str, group_cols: str = "country") -> str:
    """Build a subquery that aggregates ``events`` into the gold statistics, grouped by ``group_cols``."""
    mean_expr = (
        "(sum(magnitude::DECIMAL(18, 6)) * 1000000)::HUGEINT::DOUBLE / (count(*) * 1e6)"
    )
    return f"""(
        SELECT {group_cols}, count(*) AS eq_count, round_even({mean_expr} * 100, 0) / 100 AS avg_magnitude,
            max(magnitude) AS max_magnitude, min(magnitude) AS min_magnitude,
            coalesce(sum(tsunami), 0)::BIGINT AS tsunami_count
        FROM {events} WHERE country IS NOT NULL GROUP BY ALL)"""


# These CTEs read from ``reports``. ``winners`` has one row per ID in each accepted delivery, ``written`` adds
# backfilled locations, and ``silver`` keeps the latest row per ID across all deliveries.
LATEST_REPORTS_CTE = f"""
    survivors AS (
        SELECT * FROM reports WHERE {HAS_NATURAL_KEY} AND magnitude > 0
        QUALIFY report_id = min(report_id) OVER (PARTITION BY ingest_timestamp, {KEY})),
    winners AS (
        SELECT {event_id_sql("event_time")} AS id, * EXCLUDE (event_time)
            REPLACE (event_time AS date_time, coalesce(alert, 'not available') AS alert)
        FROM survivors
        WHERE ingest_timestamp NOT IN (SELECT ingest_timestamp FROM survivors WHERE event_time IS NULL)
        QUALIFY report_id = max(report_id) OVER (PARTITION BY ingest_timestamp, id))"""
SILVER_CTE = f"""{LATEST_REPORTS_CTE},
    written AS MATERIALIZED {backfill_location_sql("winners")},
    silver AS (
        SELECT id, {COLUMNS} FROM written
        QUALIFY ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY id))"""
MERGED_CTE = f"""{CATALOG_CTE}, {REPORTS_CTE}, {SILVER_CTE},
    merged AS (SELECT * FROM silver UNION ALL SELECT * FROM catalog WHERE id NOT IN (SELECT id FROM silver))"""

# ``valid`` holds the reports that pass row-level validation, and ``seen`` the distinct events among them.
VALID_EVENTS_CTE = f"""{REPORTS_CTE},
    valid AS (
        SELECT {event_id_sql("event_time")} AS id, * EXCLUDE (event_time) REPLACE (event_time AS date_time)
        FROM reports WHERE {HAS_NATURAL_KEY} AND magnitude > 0 AND event_time IS NOT NULL),
    seen AS (SELECT DISTINCT id, {KEY} FROM valid)"""


def is_number_sql(expr: str, integer_only: bool = False) -> str:
    """Build a predicate that checks whether a CSV value is a finite number, or fits an int if ``integer_only``."""
    as_double = f"try_cast({expr} AS DOUBLE)"
    fits_type = (
        f"{as_double} = try_cast({as_double} AS INTEGER)"
        if integer_only
        else f"isfinite({as_double})"
    )
    return rf"(regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND coalesce({fits_type}, false))"


def _csv_value_sql(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _csv_column_sql(name: str, data_type) -> str:
    as_double = f"try_cast({_csv_value_sql(name)} AS DOUBLE)"
    typed_expr = {
        TEXT: _csv_value_sql(name),
        DOUBLE: as_double,
        INT: f"try_cast({as_double} AS INTEGER)",
    }[data_type]
    return f"{typed_expr} AS {name}"


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_INVALID_NUMBER_POSITIONS = ", ".join(
    f"CASE WHEN {_csv_value_sql(field.name)} IS NOT NULL AND NOT {is_number_sql(_csv_value_sql(field.name), field.dataType == INT)}"
    f" THEN list_position(names, '{field.name}') END"
    for field in SOURCE
    if field.dataType != TEXT
)

# Parse the raw CSV lines into ``headers``, tokenized rows (``split``), typed ``records`` and the rows loaded
# into ``bronze``.
CSV_CTE = f"""
    fields AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
        FROM quake_csv_lines),
    headers AS (
        SELECT file_id, line_no AS header_no, fields AS header,
            coalesce(list_transform(
                fields, lambda f: replace(lower(if(f = 'magType', 'mag_type', f)), ' ', '_')), []) AS names,
            list_sort(list_filter({list(SOURCE_COLUMNS)}, lambda c: NOT list_contains(names, c))) AS missing,
            list_sort(list_distinct(list_filter(names, lambda c: c NOT IN {SOURCE_COLUMNS}))) AS extra
        FROM fields QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
    split AS MATERIALIZED (
        SELECT file_id, line_no, line_text, names,
            list_transform(fields, lambda f: CASE WHEN NOT list_contains({MISSING_TOKENS}, f) THEN f END) AS cells,
            CASE WHEN header IS NULL OR fields IS NULL THEN 'quoting'
                WHEN len(fields) > len(header) THEN 'surplus_fields' END AS layout_fault
        FROM fields JOIN headers USING (file_id) WHERE line_no > header_no AND line_text <> ''),
    records AS (
        SELECT file_id, line_no, line_text, {", ".join(_csv_column_sql(field.name, field.dataType) for field in SOURCE)},
            CASE WHEN layout_fault IS NULL THEN names[least({_INVALID_NUMBER_POSITIONS})] END AS column_name,
            coalesce(layout_fault, CASE WHEN column_name IS NOT NULL THEN 'bad_number' END) AS reason
        FROM split),
    loaded AS (
        SELECT * FROM headers
        WHERE header IS NOT NULL AND file_id NOT IN (SELECT file_id FROM records WHERE reason IS NOT NULL)),
    bronze AS (SELECT file_id, line_no, {COLUMNS}, missing FROM records JOIN loaded USING (file_id))"""
CSV_SILVER_CTE = f"""{CSV_CTE},
    reports AS (
        SELECT line_no AS report_id, {COLUMNS}, file_id AS ingest_timestamp, {EVENT_TIME} AS event_time
        FROM bronze WHERE len(missing) = 0),
    {SILVER_CTE}"""

# Connected components: given ``nodes`` (id) and bidirectional ``links`` (a, b), label each node with the
# lowest ID in its component.
COMPONENTS_CTE = """reached (root, id) AS (
        SELECT id, id FROM nodes WHERE id NOT IN (SELECT a FROM links WHERE b < a)
        UNION SELECT root, b FROM reached JOIN links ON a = id),
    components AS (SELECT id, min(root) AS component FROM reached GROUP BY id)"""
