"""DuckDB reference SQL for the queries in `staging`."""

from starloom.queries.common_sql import (
    AIRPORT_FIELDS,
    AIRPORT_TEXTS,
    EVENT_RECORDS,
    SONG_RECORDS,
    within_text_limit,
    number,
    whole,
    with_ctes,
)

STAGE_JSON_PATHS = f"""{with_ctes(EVENT_RECORDS)}
    SELECT * EXCLUDE (file_key, line_no) FROM sound_event_records"""

STAGE_REPLACE = STAGE_JSON_PATHS

STAGE_JSON_AUTO = f"""{with_ctes(SONG_RECORDS)}
    SELECT * EXCLUDE (file_key, arrived_at) FROM sound_song_records"""

STAGE_TEMPLATED_PREFIX = f"""{with_ctes(EVENT_RECORDS)}
    SELECT * EXCLUDE (line_no) FROM sound_event_records
    WHERE starts_with(file_key, 'log_data/2025/02/01')"""

_AIRPORT_NUMERIC_CASTS = {
    "elevation_ft": whole("t.elevation_ft", "INT"),
    "latitude": number("t.latitude"),
    "longitude": number("t.longitude"),
}
_CAST_COLUMNS = ", ".join(
    f"{cast_expr} AS {name}" for name, cast_expr in _AIRPORT_NUMERIC_CASTS.items()
)
_VALID_CASTS_CONDITION = " AND ".join(
    f"(t.{name} IS NULL OR {cast_expr} IS NOT NULL)"
    for name, cast_expr in _AIRPORT_NUMERIC_CASTS.items()
)

STAGE_DELIMITED = f"""{with_ctes(AIRPORT_TEXTS)}
    SELECT * EXCLUDE (width, line) REPLACE ({_CAST_COLUMNS})
    FROM airport_texts t
    WHERE width = 12 AND {_VALID_CASTS_CONDITION}
      AND {within_text_limit(*(name for name in AIRPORT_FIELDS if name not in _AIRPORT_NUMERIC_CASTS))}"""

STAGE_REJECTS = f"""{with_ctes(EVENT_RECORDS, SONG_RECORDS)}
    SELECT feed, file_key, line_no, fault[1] AS reason, fault[2] AS column_name
    FROM (SELECT 'events' AS feed, file_key, line_no, fault FROM event_records
          UNION ALL SELECT 'songs', file_key, 1, fault FROM song_records)
    WHERE fault IS NOT NULL"""

STAGE_STRICT_LOADS = f"""{with_ctes(EVENT_RECORDS)}
    SELECT file_key, count(line_no) AS records, count(fault) AS bad_records,
           bad_records = 0 AS loaded, if(loaded, records, 0) AS rows_stored
    FROM (SELECT DISTINCT file_key FROM event_lines) LEFT JOIN event_records USING (file_key)
    GROUP BY file_key"""
