"""DuckDB reference SQL for the `streams` queries, with each stream expressed as a batch query."""

from starloom.queries.common_sql import (
    EVENT_RECORDS,
    FACT_COLUMNS,
    PAYMENTS,
    PLAYS,
    STAR,
    build_star_ctes,
    with_ctes,
)

INCREMENTAL_FACT_LOAD = f"""{with_ctes(EVENT_RECORDS, build_star_ctes("sound_event_records"))}
    SELECT {FACT_COLUMNS} FROM fact"""

STREAM_MONTHLY_REVENUE = f"""{with_ctes(PAYMENTS)}
    SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
           count(*) AS payments, sum(amount)::DECIMAL(18,2) AS revenue
    FROM (SELECT DISTINCT * FROM repaired) WHERE payment_date IS NOT NULL GROUP BY ALL"""

STREAM_HOURLY_PLAYS = f"""{with_ctes(STAR)}
    SELECT date_trunc('hour', played_at) AS hour_start, level, count(DISTINCT play_no) AS plays,
           count(DISTINCT play_no) FILTER (is_match) AS matched_plays
    FROM joined WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_DROP_DUPLICATES = "SELECT DISTINCT * EXCLUDE (arrived_at) FROM listen_events"

STREAM_USER_STATE = f"""{with_ctes(PLAYS)}
    SELECT userid, first(p.level ORDER BY ts DESC, p.level DESC) AS level,
           min(played_at) AS first_play, max(played_at) AS last_play, count(*) AS plays
    FROM play_rows p WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid"""

STREAM_LISTENING_SPELLS = f"""{with_ctes(PLAYS)},
    pauses AS (
        SELECT userid, ts, played_at, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
        FROM play_rows WHERE userid IS NOT NULL AND ts IS NOT NULL)
    SELECT userid, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts)
                        AS spell
          FROM pauses)
    GROUP BY userid, spell"""

STREAM_QUALITY_MONITOR = """
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS row_count,
           count(*) FILTER (page = 'NextSong') AS plays,
           count(*) FILTER (page = 'NextSong' AND userid IS NULL) AS null_userid,
           count(*) FILTER (page = 'NextSong' AND sessionid IS NULL) AS null_sessionid,
           count(*) FILTER (page = 'NextSong' AND ts IS NULL) AS null_ts,
           plays > 0 AND null_userid + null_sessionid + null_ts = 0 AS passed
    FROM listen_events GROUP BY 1"""
