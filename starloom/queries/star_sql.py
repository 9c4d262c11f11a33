"""DuckDB reference SQL for the queries in `star`."""

from starloom.queries.common_sql import (
    EVENT_RECORDS,
    FACT_COLUMNS,
    TRACK_JOIN_CONDITION,
    VALID_SONG_CONDITION,
    SONG_RECORDS,
    STAGED_STAR,
    STAR,
    VALID_USER_CONDITION,
    within_text_limit,
    with_ctes,
)

FACT_SONGPLAYS = with_ctes(STAR) + f"SELECT {FACT_COLUMNS} FROM fact"

DIM_USERS = with_ctes(STAR) + f"FROM user_rows WHERE {VALID_USER_CONDITION}"

DIM_SONGS = with_ctes(STAR) + f"FROM song_rows WHERE {VALID_SONG_CONDITION}"

DIM_ARTISTS = f"""{with_ctes(STAR)}
    FROM artist_rows WHERE artistid IS NOT NULL AND {within_text_limit("artistid", "name", "location")}"""

DIM_TIME = f"""{with_ctes(STAR)}
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           weekofyear(start_time)::INT AS week, month(start_time)::VARCHAR AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::VARCHAR AS weekday
    FROM fact"""


def _row_counts_sql(table_sources: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM {source}"
        for table_name, source in table_sources.items()
    )


_SINGLE_RUN_SOURCES = {
    "staging_events": "sound_event_records",
    "staging_songs": "sound_song_records",
    "songplays": "fact",
    "users": "user_rows WHERE userid IS NOT NULL",
    "songs": "song_rows WHERE songid IS NOT NULL",
    "artists": "artist_rows WHERE artistid IS NOT NULL",
    "time": "fact",
}

STAR_BUILD = with_ctes(STAGED_STAR) + _row_counts_sql(_SINGLE_RUN_SOURCES)

STAR_RESUME = STAR_BUILD

_LAST_MONTH_CONDITION = "starts_with(file_key, 'log_data/2025/02/')"
_BOTH_MONTHS_FACT_ROWS = (
    f"fact WHERE starts_with(file_key, 'log_data/2025/01/') OR {_LAST_MONTH_CONDITION}"
)

STAR_SCHEDULED_RUNS = with_ctes(STAGED_STAR) + _row_counts_sql(
    {
        **_SINGLE_RUN_SOURCES,
        "staging_events": f"sound_event_records WHERE {_LAST_MONTH_CONDITION}",
        "users": f"""(SELECT DISTINCT userid, firstname, lastname, gender, level
                      FROM play_rows WHERE userid IS NOT NULL AND {_LAST_MONTH_CONDITION})""",
        "songplays": _BOTH_MONTHS_FACT_ROWS,
        "time": _BOTH_MONTHS_FACT_ROWS,
    }
)

_DIMENSION_JOIN_KEYS = {
    "users": "userid",
    "songs": "songid",
    "artists": "artistid",
    "time": "start_time",
}

STAR_LINK_AUDIT = with_ctes(STAGED_STAR) + " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, count(*) AS fact_rows,
               count(*) - count({join_key}) AS unlinked_rows,
               count({join_key}) - count(entries) AS orphan_rows,
               count(*) FILTER (entries > 1) AS ambiguous_rows
        FROM fact LEFT JOIN (SELECT {join_key}, count(*) AS entries FROM {_SINGLE_RUN_SOURCES[dimension]} GROUP BY 1)
             USING ({join_key})"""
    for dimension, join_key in _DIMENSION_JOIN_KEYS.items()
)

STAR_QUARANTINE_SUMMARY = f"""{with_ctes(STAGED_STAR)}
    SELECT table_name, fault[1] AS problem, fault[2] AS problem_column, count(*) AS row_count
    FROM (SELECT 'staging_events' AS table_name, fault FROM event_records
          UNION ALL SELECT 'staging_songs', fault FROM song_records
          UNION ALL SELECT 'songplays', ['required', if(playid IS NULL, 'playid', 'userid')]
                    FROM joined WHERE playid IS NULL OR userid IS NULL
          UNION ALL SELECT 'users', ['required', 'userid'] FROM user_rows WHERE userid IS NULL
          UNION ALL SELECT 'songs', ['required', 'songid'] FROM song_rows WHERE songid IS NULL
          UNION ALL SELECT 'artists', ['required', 'artistid']
                    FROM artist_rows WHERE artistid IS NULL)
    WHERE fault IS NOT NULL GROUP BY ALL"""

_VALID_CATALOG_CONDITION = within_text_limit(
    "artist_id", "artist_name", "artist_location", "song_id", "title"
)

CREATE_TABLES = _row_counts_sql(
    {
        **dict.fromkeys(_SINGLE_RUN_SOURCES, "range(0)"),
        "staging_songs": f"song_catalog WHERE {_VALID_CATALOG_CONDITION}",
    }
)

CHECK_NON_EMPTY = """
    SELECT *, row_count > 0 AS passed,
           list_position = min(list_position) FILTER (row_count = 0) OVER () AS stops_run
    FROM (VALUES ('listen_events', 1, (SELECT count(*) FROM listen_events)),
                 ('song_catalog', 2, (SELECT count(*) FROM song_catalog)),
                 ('songplays', 3, 0),
                 ('arrivals', 4, (SELECT count(*) FROM arrivals)),
                 ('users', 5, 0)) listed(table_name, list_position, row_count)"""

CONFORM_TO_SCHEMA = f"""{with_ctes(STAR)}
    SELECT * EXCLUDE (culprit),
           CASE WHEN songid IS NULL THEN 'required' WHEN culprit IS NOT NULL THEN 'too_long'
           END AS problem,
           culprit AS problem_column
    FROM (SELECT *, CASE WHEN songid IS NULL OR length(songid) > 256 THEN 'songid'
                         WHEN length(title) > 256 THEN 'title'
                         WHEN length(artistid) > 256 THEN 'artistid' END AS culprit
          FROM song_entries)"""


def _constraint_audit_sql(
    table_name: str, source: str, key: str, required_column: str = "true"
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS row_count,
               count(*) FILTER ({key} IS NULL OR {required_column} IS NULL) AS null_rows,
               count(DISTINCT {key}) FILTER (copies > 1) AS duplicate_keys,
               count({key}) - count(DISTINCT {key}) AS surplus_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {source})"""


CONSTRAINT_AUDIT = f"""{with_ctes(STAR)}
    {_constraint_audit_sql("songplays", "joined", "playid", "userid")}
    UNION ALL {_constraint_audit_sql("time", "joined", "start_time")}
    UNION ALL {_constraint_audit_sql("users", "user_rows", "userid")}
    UNION ALL {_constraint_audit_sql("songs", "song_rows", "songid")}
    UNION ALL SELECT 'artists', count(*), count(*) - count(artistid), NULL, NULL FROM artist_rows"""

STAR_FLAT_TABLE = f"""{with_ctes(STAR)}
    SELECT userid, start_time, dayofweek(start_time)::VARCHAR AS weekday, songid, artistid,
           (SELECT min(p.gender) FROM play_rows p WHERE p.userid = f.userid) AS gender,
           (SELECT min(title) FROM song_catalog WHERE song_id = f.songid) AS title,
           (SELECT min(artist_name) FROM song_catalog WHERE artist_id = f.artistid) AS artist_name
    FROM fact f"""

QUARANTINE_REPLAY = f"""{with_ctes(EVENT_RECORDS, SONG_RECORDS)},
    mended AS (
        SELECT * REPLACE (left(song, 256) AS song, left(artist, 256) AS artist),
               CASE WHEN fault[1] = 'malformed' THEN 'malformed'
                    WHEN page IS DISTINCT FROM 'NextSong' THEN 'no_play'
                    WHEN userid IS NULL OR sessionid IS NULL OR ts IS NULL THEN 'incomplete'
                    ELSE 'loaded' END AS outcome
        FROM event_records WHERE fault IS NOT NULL)
    SELECT file_key, line_no, outcome, if(outcome = 'malformed', NULL, unfit) AS mended_columns,
           if(outcome = 'loaded',
              greatest((SELECT count(*) FROM sound_song_records c WHERE {TRACK_JOIN_CONDITION}), 1),
              0) AS fact_rows
    FROM mended p"""
