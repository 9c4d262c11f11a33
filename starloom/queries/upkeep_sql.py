"""DuckDB reference SQL for the `upkeep` queries."""

from starloom.queries.common_sql import (
    FACT_COLUMNS,
    TRACK_JOIN_CONDITION,
    PLAYS,
    VALID_SONG_CONDITION,
    SONG_RECORDS,
    STAR,
    VALID_USER_CONDITION,
    with_ctes,
)

_USER_ATTRIBUTES_CTE = f"""
    described AS (
        SELECT * EXCLUDE (play_no)
        FROM user_plays JOIN (SELECT play_no, ts, arrived_at FROM play_rows) USING (play_no)
        WHERE {VALID_USER_CONDITION})"""

LOAD_FACT_APPEND = f"""{with_ctes(STAR)}
    SELECT {FACT_COLUMNS} FROM fact WHERE arrived_at < '2025-01-01'
    UNION ALL SELECT {FACT_COLUMNS} FROM fact WHERE arrived_at >= '2024-12-25'"""

LOAD_DIM_APPEND = f"""{with_ctes(STAR, _USER_ATTRIBUTES_CTE)}
    SELECT * EXCLUDE (delivery)
    FROM (SELECT DISTINCT * EXCLUDE (ts, arrived_at), date_trunc('month', arrived_at) AS delivery
          FROM described)"""

LOAD_DIM_REPLACE = f"""{with_ctes(STAR, _USER_ATTRIBUTES_CTE)}
    SELECT DISTINCT * EXCLUDE (ts, arrived_at) FROM described WHERE arrived_at >= '2025-01-01'"""

TRUNCATE_TABLE = """
    SELECT phase, if(phase = 'emptied', 0, (SELECT count(*) FROM arrivals)) AS row_count,
           (SELECT string_agg(name, ',' ORDER BY cid) FROM pragma_table_info('arrivals'))
               AS column_names
    FROM (VALUES ('loaded'), ('emptied'), ('reloaded')) phases(phase)"""

FACT_BACKFILL_DAYS = f"""{with_ctes(STAR)}
    SELECT play_date, count(*) FILTER (arrived_at < '2025-01-01') AS rows_before,
           count(*) AS rows_after, rows_after > rows_before AS rebuilt
    FROM fact GROUP BY play_date"""

FACT_MERGE = f"""{with_ctes(STAR)}
    SELECT {FACT_COLUMNS} FROM fact
    QUALIFY 1 = row_number() OVER (
        PARTITION BY playid
        ORDER BY arrived_at, songid, artistid, userid, level, location, user_agent)"""

FACT_REMATCH_LATE_SONGS = f"""{with_ctes(STAR, SONG_RECORDS)}
    SELECT playid, start_time, userid, c.song_id AS songid, c.artist_id AS artistid
    FROM fact p JOIN sound_song_records c ON {TRACK_JOIN_CONDITION}
    WHERE NOT is_match AND c.song_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY play_no ORDER BY c.song_id, c.artist_id)"""

USERS_UPSERT = f"""{with_ctes(STAR, _USER_ATTRIBUTES_CTE)}
    SELECT * EXCLUDE (ts, arrived_at), ts AS last_ts FROM described WHERE ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userid
        ORDER BY ts DESC, level DESC, first_name DESC, last_name DESC, gender DESC)"""

SONGS_UPSERT = f"""{with_ctes(STAR, SONG_RECORDS)},
    seeded AS (
        FROM song_rows WHERE {VALID_SONG_CONDITION}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY songid ORDER BY year DESC, duration DESC, title DESC, artistid DESC)),
    updates AS (
        SELECT song_id AS songid, title, artist_id AS artistid, year, duration
        FROM sound_song_records WHERE song_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY song_id ORDER BY arrived_at DESC, file_key DESC)),
    changes AS (FROM updates EXCEPT FROM seeded)
    SELECT *, if(songid IN (SELECT songid FROM seeded), 'updated', 'inserted') AS action
    FROM changes
    UNION ALL SELECT *, 'unchanged' FROM seeded ANTI JOIN changes USING (songid)"""

USERS_LEVEL_HISTORY = f"""{with_ctes(PLAYS)},
    moments AS (
        SELECT userid, played_at, max(level) AS level FROM play_rows
        WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL),
    starts AS (
        FROM moments
        QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY played_at))
    SELECT userid, (row_number() OVER w)::INT AS version, level, played_at AS valid_from,
           lead(played_at) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY userid ORDER BY played_at)"""

ARTISTS_ONE_ROW = f"""{with_ctes(STAR)}
    SELECT * EXCLUDE (entries), count(*) OVER (PARTITION BY artistid) AS descriptions
    FROM (SELECT *, count(*) AS entries FROM artist_entries WHERE artistid IS NOT NULL GROUP BY ALL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY artistid ORDER BY entries DESC, name, location, lattitude, longitude)"""

ARTIST_IDENTITY_GROUPS = """
    WITH RECURSIVE named AS (
        SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
        FROM song_catalog WHERE artist_id IS NOT NULL),
    reach(artistid, other) AS (
        SELECT artist_id, artist_id FROM named
        UNION
        SELECT reach.artistid, b.artist_id
        FROM reach JOIN named a ON a.artist_id = reach.other JOIN named b ON b.name = a.name)
    SELECT artistid, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY artistid"""
