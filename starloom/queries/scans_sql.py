"""DuckDB reference SQL for the queries in `scans`."""

from starloom.queries.common_sql import (
    AIRPORT_FIELDS,
    AIRPORT_TEXTS,
    EVENT_KEYS,
    NON_BLANK_PATTERN,
    PAYMENT_FIELDS,
    PAYMENT_TEXTS,
    SONG_KEYS,
    json_object,
    number,
    parse_utc_timestamp,
    whole,
    with_ctes,
)


def _build_type_inference_ctes(
    prefix: str, source_table: str, fields: list[str]
) -> str:
    """Build the CTEs `<prefix>_cells` (unpivoted values) and `<prefix>_types` (column types)."""
    return f"""
        {prefix}_cells AS MATERIALIZED (
            SELECT record, unnest(range(1, {len(fields) + 1}))::INT AS column_position,
                   unnest({fields}) AS column_name, unnest([{", ".join(fields)}]) AS v
            FROM (SELECT *, row_number() OVER () AS record FROM {source_table})),
        {prefix}_types AS (
            SELECT column_position, column_name,
                   CASE count(v) WHEN 0 THEN 'string'
                        WHEN count({whole("v", "INT")}) THEN 'int'
                        WHEN count({whole("v")}) THEN 'bigint'
                        WHEN count({number("v")}) THEN 'double'
                        WHEN count({parse_utc_timestamp("v")}) THEN 'timestamp' ELSE 'string' END AS data_type
            FROM {prefix}_cells GROUP BY ALL)"""


_AIRPORT_INFERENCE_CTES = _build_type_inference_ctes(
    "airport", "airport_texts", AIRPORT_FIELDS
)
_PAYMENT_INFERENCE_CTES = _build_type_inference_ctes(
    "payment", "payment_texts", PAYMENT_FIELDS
)

CSV_SCAN_RAW = f"""
    SELECT nullif(if(line[1] = '"', split_part(line, '"', 2), split_part(line, ',', 1)), '') AS _c0
    FROM payment_lines WHERE regexp_matches(line, '{NON_BLANK_PATTERN}')"""

CSV_SCAN_HEADER = (
    with_ctes(AIRPORT_TEXTS) + "SELECT * EXCLUDE (width, line) FROM airport_texts"
)

CSV_SCAN_DELIMITED = (
    with_ctes(PAYMENT_TEXTS) + "SELECT * EXCLUDE (width, line) FROM payment_texts"
)

# SQL cannot infer result types from the data, so these casts assume all three columns are clean.
CSV_SCAN_INFER = f"""
    SELECT * REPLACE (elevation_ft::INT AS elevation_ft, latitude::DOUBLE AS latitude,
                      longitude::DOUBLE AS longitude)
    FROM ({CSV_SCAN_HEADER})"""

SCHEMA_REPORT = f"""{with_ctes(AIRPORT_TEXTS, PAYMENT_TEXTS, _AIRPORT_INFERENCE_CTES, _PAYMENT_INFERENCE_CTES)}
    SELECT 'airports' AS dataset, *, true AS nullable FROM airport_types
    UNION ALL SELECT 'payments', *, true FROM payment_types"""

AIRPORT_PROFILE = f"""{with_ctes(AIRPORT_TEXTS, _AIRPORT_INFERENCE_CTES)},
    typed AS (
        SELECT record, column_name, data_type,
               CASE data_type WHEN 'string' THEN v WHEN 'double' THEN ({number("v")} + 0)::VARCHAR
                    WHEN 'timestamp' THEN {parse_utc_timestamp("v")}::VARCHAR ELSE {whole("v")}::VARCHAR
               END AS value
        FROM airport_cells JOIN airport_types USING (column_name)),
    records AS (SELECT list(value ORDER BY column_name) AS fields FROM typed GROUP BY record)
    SELECT column_name, data_type, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count, count(*) AS row_count,
           (SELECT count(DISTINCT fields) = count(*) FROM records) AS no_duplicates,
           (SELECT count(value) = count(*) FROM typed) AS no_nulls
    FROM typed GROUP BY column_name, data_type"""

DISTINCT_COUNT_COLUMN = f"""{with_ctes(AIRPORT_TEXTS)}
    SELECT 'type' AS column_name, count(DISTINCT type) AS distinct_count FROM airport_texts"""

TEXT_SCAN_WHOLE = """
    SELECT file_key, replace(body, chr(9), '') AS body
    FROM (FROM label_files UNION ALL BY NAME FROM song_files)"""

JSON_KEY_CENSUS = f"""
    WITH objects AS (
        SELECT 'events' AS feed, {list(EVENT_KEYS)} AS known, {json_object("line")} AS doc
        FROM event_lines
        UNION ALL SELECT 'songs', {list(SONG_KEYS)}, {json_object("body")} FROM song_files),
    members AS (
        SELECT feed, known, row_number() OVER () AS record, json_keys(doc) AS names,
               json_type(doc, '$.*') AS kinds
        FROM objects),
    last_members AS (
        SELECT feed, record, json_key, list_contains(known, json_key) AS declared,
               arg_max(kind, place) AS kind
        FROM (SELECT *, unnest(names) AS json_key, unnest(kinds) AS kind,
                     unnest(range(len(names))) AS place FROM members)
        GROUP BY ALL)
    SELECT feed, json_key,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS value_kind,
           count(*) AS records, declared
    FROM last_members GROUP BY ALL"""
