"""DuckDB reference SQL for the `fact_steps` queries."""

from starloom.queries.common_sql import FACT_COLUMNS, STAR, with_ctes

_EVENTS_WITH_START_TIME = (
    "(SELECT make_timestamp(ts // 1000 * 1000000) AS start_time, * FROM listen_events)"
)
_KEY_TEXT = "sessionid || strftime(start_time, '%Y-%m-%d %H:%M:%S')"

FILTER_EQUALS = "FROM listen_events WHERE page = 'NextSong'"

DERIVE_COLUMN = f"FROM {_EVENTS_WITH_START_TIME} WHERE page = 'NextSong'"

LEFT_JOIN_MULTI_KEY = f"""{with_ctes(STAR)}
    SELECT sessionid, ts, song, artist, round(length)::DECIMAL(18,0) AS length, songid, artistid
    FROM joined"""

PROJECT_ALIAS = with_ctes(STAR) + f"SELECT {FACT_COLUMNS} FROM joined"

SELECT_DISTINCT = with_ctes(STAR) + "FROM user_rows"

EPOCH_MS_TO_TIMESTAMP = f"SELECT ts, start_time FROM {_EVENTS_WITH_START_TIME}"

CONCAT_AS_TEXT = f"SELECT sessionid, start_time, {_KEY_TEXT} AS key_text FROM {_EVENTS_WITH_START_TIME}"

MD5_SURROGATE_KEY = f"SELECT sessionid, start_time, md5({_KEY_TEXT}) AS playid FROM {_EVENTS_WITH_START_TIME}"

EXTRACT_HOUR = (
    f"SELECT start_time, hour(start_time)::INT AS hour FROM {_EVENTS_WITH_START_TIME}"
)

EXTRACT_DAY = (
    f"SELECT start_time, day(start_time)::INT AS day FROM {_EVENTS_WITH_START_TIME}"
)

EXTRACT_WEEK = f"SELECT start_time, weekofyear(start_time)::INT AS week FROM {_EVENTS_WITH_START_TIME}"

EXTRACT_MONTH = (
    f"SELECT start_time, month(start_time)::INT AS month FROM {_EVENTS_WITH_START_TIME}"
)

EXTRACT_YEAR = (
    f"SELECT start_time, year(start_time)::INT AS year FROM {_EVENTS_WITH_START_TIME}"
)

EXTRACT_DAYOFWEEK = f"SELECT start_time, dayofweek(start_time)::INT AS weekday FROM {_EVENTS_WITH_START_TIME}"
