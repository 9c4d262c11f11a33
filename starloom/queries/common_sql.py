"""Expressions and CTEs shared by the DuckDB reference queries of several topics.

They implement the rules independently and share no code with the Spark queries they verify.
"""

NON_BLANK_PATTERN = r"[^\t-\r\x{85}\p{Z}]"
INTEGER_PATTERN = " *[+-]?[0-9]+ *"
NUMBER_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)? *"
DATE_PATTERN = r" *\d{4}-\d\d-\d\d *"
TIMESTAMP_PATTERN = (
    r" *(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:([+-])(\d\d)(?::([0-5]\d))?)? *"
)


def whole(expr: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '{INTEGER_PATTERN}'), try_cast({expr} AS {sql_type}), NULL)"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    return f"if(regexp_full_match({expr}, '{NUMBER_PATTERN}'), try_cast({expr} AS {sql_type}), NULL)"


def _extract_timestamp_part(expr: str, group: int) -> str:
    return f"regexp_extract({expr}, '^{TIMESTAMP_PATTERN}$', {group})"


def parse_local_timestamp(expr: str) -> str:
    return f"try_cast({_extract_timestamp_part(expr, 1)} AS TIMESTAMP)"


def parse_utc_timestamp(expr: str) -> str:
    sign, hours, minutes = (_extract_timestamp_part(expr, group) for group in (2, 3, 4))
    offset = (
        f"({sign} || '1')::INT * (('0' || {hours})::INT * 60 + ('0' || {minutes})::INT)"
    )
    return f"({parse_local_timestamp(expr)} - to_minutes({offset}))"


def within_text_limit(*columns: str) -> str:
    """Build a predicate that checks that no column exceeds the string length limit."""
    return " AND ".join(f"coalesce(length({name}), 0) <= 256" for name in columns)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


EVENT_KEYS = {
    "artist": "VARCHAR",
    "auth": "VARCHAR",
    "firstName": "VARCHAR",
    "gender": "VARCHAR",
    "itemInSession": "INT",
    "lastName": "VARCHAR",
    "length": "DECIMAL(18,0)",
    "level": "VARCHAR",
    "location": "VARCHAR",
    "method": "VARCHAR",
    "page": "VARCHAR",
    "registration": "DECIMAL(18,0)",
    "sessionId": "BIGINT",
    "song": "VARCHAR",
    "status": "INT",
    "ts": "BIGINT",
    "userAgent": "VARCHAR",
    "userId": "BIGINT",
}

SONG_KEYS = {
    "num_songs": "INT",
    "artist_id": "VARCHAR",
    "artist_name": "VARCHAR",
    "artist_latitude": "DECIMAL(18,0)",
    "artist_longitude": "DECIMAL(18,0)",
    "artist_location": "VARCHAR",
    "song_id": "VARCHAR",
    "title": "VARCHAR",
    "duration": "DECIMAL(18,0)",
    "year": "INT",
}


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def _build_record_ctes(name: str, source_sql: str, key_types: dict[str, str]) -> str:
    """Build the CTEs `name` (all parsed records) and `sound_<name>` (valid records only).

    In `name`, `fault` holds a record's first error and `unfit` lists all its invalid columns.
    """
    select_exprs, error_cases = [], []
    for key, sql_type in key_types.items():
        expr = f"json_extract_string(doc, '$.{key}')"
        column = key.lower()
        if sql_type == "VARCHAR":
            select_exprs.append(f'{expr} AS "{column}"')
            error_cases.append(
                f"WHEN length({expr}) > 256 THEN ['too_long', '{column}']"
            )
        else:
            value = (
                number(expr, sql_type)
                if "DECIMAL" in sql_type
                else whole(expr, sql_type)
            )
            select_exprs.append(f'{value} AS "{column}"')
            error_cases.append(
                f"WHEN {expr} <> '' AND {value} IS NULL THEN ['bad_value', '{column}']"
            )
    invalid_columns = ", ".join(
        f"(CASE {error_case} END)[2]" for error_case in error_cases
    )
    return f"""
        {name} AS MATERIALIZED (
            SELECT * EXCLUDE (raw, doc), {", ".join(select_exprs)}, concat_ws(',', {invalid_columns}) AS unfit,
                   CASE WHEN doc IS NULL THEN ['malformed', NULL] {" ".join(error_cases)} END AS fault
            FROM (SELECT *, {json_object("raw")} AS doc FROM ({source_sql}))
            WHERE regexp_matches(raw, '{NON_BLANK_PATTERN}')),
        sound_{name} AS (SELECT * EXCLUDE (fault, unfit) FROM {name} WHERE fault IS NULL)"""


_LINE_WITHOUT_BOM = "if(line_no = 1 AND line[1] = chr(65279), line[2:], line)"
EVENT_RECORDS = _build_record_ctes(
    "event_records",
    f"SELECT file_key, line_no, {_LINE_WITHOUT_BOM} AS raw FROM event_lines",
    EVENT_KEYS,
)
SONG_RECORDS = _build_record_ctes(
    "song_records",
    "SELECT file_key, arrived_at, body AS raw FROM song_files",
    SONG_KEYS,
)

FACT_COLUMNS = "playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent"
TRACK_JOIN_CONDITION = "p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)"


def play_rows(events: str = "listen_events") -> str:
    return f"""
        play_rows AS MATERIALIZED (
            SELECT *, row_number() OVER () AS play_no,
                   make_timestamp(ts // 1000 * 1000000) AS start_time,
                   make_timestamp(ts * 1000) AS played_at, played_at::DATE AS play_date
            FROM {events} WHERE page = 'NextSong')"""


def build_star_ctes(
    events: str = "listen_events", catalog: str = "song_catalog"
) -> str:
    """Build CTEs for `play_rows`, `joined`, the valid `fact` rows and unvalidated dimensions."""
    return f"""{play_rows(events)},
        joined AS (
            SELECT p.*, c.song_id AS songid, c.artist_id AS artistid, p.useragent AS user_agent,
                   c.title IS NOT NULL AS is_match,
                   md5(p.sessionid || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid
            FROM play_rows p LEFT JOIN {catalog} c ON {TRACK_JOIN_CONDITION}),
        fact AS (
            SELECT * FROM joined
            WHERE playid IS NOT NULL AND userid IS NOT NULL
              AND {within_text_limit("level", "songid", "artistid", "location", "user_agent")}),
        user_plays AS (
            SELECT userid, firstname AS first_name, lastname AS last_name, gender, level, play_no
            FROM play_rows),
        user_rows AS (SELECT DISTINCT * EXCLUDE (play_no) FROM user_plays),
        song_entries AS (
            SELECT song_id AS songid, title, artist_id AS artistid, year,
                   round(duration)::DECIMAL(18,0) AS duration
            FROM {catalog}),
        song_rows AS (SELECT DISTINCT * FROM song_entries),
        artist_entries AS (
            SELECT artist_id AS artistid, artist_name AS name, artist_location AS location,
                   round(artist_latitude)::DECIMAL(18,0) AS lattitude,
                   round(artist_longitude)::DECIMAL(18,0) AS longitude
            FROM {catalog}),
        artist_rows AS (SELECT DISTINCT * FROM artist_entries)"""


PLAYS = play_rows()
STAR = build_star_ctes()
STAGED_STAR = ",".join(
    [
        EVENT_RECORDS,
        SONG_RECORDS,
        build_star_ctes("sound_event_records", "sound_song_records"),
    ]
)
VALID_USER_CONDITION = f"userid IS NOT NULL AND {within_text_limit('first_name', 'last_name', 'gender', 'level')}"
VALID_SONG_CONDITION = (
    f"songid IS NOT NULL AND {within_text_limit('songid', 'title', 'artistid')}"
)

AIRPORT_FIELDS = (
    "ident type name elevation_ft continent iso_country iso_region municipality iata_code "
    "local_code latitude longitude"
).split()
PAYMENT_IDS = ["payment_id", "customer_id", "staff_id", "rental_id"]
PAYMENT_FIELDS = [*PAYMENT_IDS, "amount", "payment_date"]


def _fields(name: str, lines_table: str, split_expr: str, columns: list[str]) -> str:
    select_list = ", ".join(
        f"nullif(parts[{i}], '') AS {col}" for i, col in enumerate(columns, 1)
    )
    return f"""
        {name} AS MATERIALIZED (
            SELECT {select_list}, len(parts) AS width, line
            FROM (SELECT line, {split_expr} AS parts FROM {lines_table}
                  WHERE line_no > 1 AND regexp_matches(line, '{NON_BLANK_PATTERN}')))"""


_UNQUOTED_PARTS = """
    [if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part)
     FOR part IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""

AIRPORT_TEXTS = _fields(
    "airport_texts", "airport_lines", _UNQUOTED_PARTS, AIRPORT_FIELDS
)
PAYMENT_TEXTS = _fields(
    "payment_texts", "payment_lines", "string_split(line, ';')", PAYMENT_FIELDS
)

_TYPED_IDS = ", ".join(f"{whole(f't.{name}')} AS {name}" for name in PAYMENT_IDS)
_VALID_IDS_CONDITION = " AND ".join(
    f"(t.{n} IS NULL OR {whole(f't.{n}')} IS NOT NULL)" for n in PAYMENT_IDS
)

PAYMENTS = f"""{PAYMENT_TEXTS},
    repaired AS (
        SELECT {_TYPED_IDS}, {number("t.amount", "DECIMAL(18,2)")} AS amount,
               {parse_utc_timestamp("t.payment_date")} AS payment_date, line
        FROM payment_texts t),
    declared AS (
        SELECT {_TYPED_IDS}, {number("t.amount")} AS amount,
               {parse_local_timestamp("t.payment_date")}::DATE AS payment_date,
               {number("t.amount", "DECIMAL(18,2)")} AS cents
        FROM payment_texts t
        WHERE width = 6 AND {_VALID_IDS_CONDITION}
          AND (t.amount IS NULL OR {number("t.amount")} IS NOT NULL)
          AND (t.payment_date IS NULL OR {parse_local_timestamp("t.payment_date")} IS NOT NULL))"""
