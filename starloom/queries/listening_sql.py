"""DuckDB reference SQL for the exact (non-approximate) reports in `listening`."""

from starloom.queries.common_sql import PLAYS, STAR, with_ctes

MATCH_RATE_DAILY = f"""{with_ctes(STAR)}
    SELECT play_date, count(*) AS plays, count(*) FILTER (found = 0) AS unmatched,
           count(*) FILTER (found = 1) AS matched_once, count(*) FILTER (found > 1) AS matched_many,
           sum(found)::BIGINT + unmatched AS joined_rows, (plays - unmatched) / plays AS match_rate
    FROM (SELECT play_no, play_date, count(*) FILTER (is_match) AS found FROM joined GROUP BY ALL)
    GROUP BY play_date"""

UNMATCHED_REASONS = f"""{with_ctes(STAR)}
    SELECT song, artist, length,
           CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
                WHEN EXISTS (FROM song_catalog WHERE title = song AND artist_name = artist)
                     THEN 'length'
                WHEN EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'title'
                ELSE 'artist' END AS reason,
           plays
    FROM (SELECT song, artist, round(length)::DECIMAL(18,0) AS length, count(*) AS plays
          FROM joined WHERE NOT is_match GROUP BY ALL)"""


def _normalize_text(expr: str) -> str:
    return f"lower(trim(nfc_normalize({expr}), ' '))"


LOOSE_SONG_MATCH = f"""{with_ctes(STAR)}
    SELECT song, artist, length, song_id AS songid,
           abs(duration - length)::DECIMAL(12,5) AS gap_seconds, plays
    FROM (SELECT song, artist, length, count(*) AS plays
          FROM joined WHERE NOT is_match GROUP BY ALL)
         JOIN song_catalog
           ON {_normalize_text("song")} = {_normalize_text("title")} AND {_normalize_text("artist")} = {_normalize_text("artist_name")}
    WHERE song_id IS NOT NULL AND abs(duration - length) <= 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY song, artist, length ORDER BY gap_seconds, song_id)"""

TOP_SONGS_WEEKLY = f"""{with_ctes(STAR)}
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, songid))::INT AS place,
           songid, plays, listeners
    FROM (SELECT date_trunc('week', play_date)::DATE AS week_start, songid,
                 count(DISTINCT play_no) AS plays, count(DISTINCT userid) AS listeners
          FROM joined WHERE songid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

ARTIST_AUDIENCE = f"""{with_ctes(STAR)}
    SELECT artistid, songs, count(DISTINCT play_no) AS plays,
           count(DISTINCT play_no) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT userid) AS listeners
    FROM (SELECT artistid, count(DISTINCT songid) AS songs FROM song_entries
          WHERE artistid IS NOT NULL GROUP BY ALL)
         LEFT JOIN joined USING (artistid)
    GROUP BY ALL"""

PLAYS_BY_TIME = f"""{with_ctes(PLAYS)}
    SELECT dayofweek(played_at)::INT AS weekday, hour(played_at)::INT AS hour, level,
           count(*) AS plays, count(DISTINCT userid) AS listeners,
           sum(length)::DECIMAL(22,5) AS play_seconds
    FROM play_rows WHERE ts IS NOT NULL GROUP BY ALL"""

SESSION_SUMMARY = """
    SELECT userid, sessionid, make_timestamp(min(ts) * 1000) AS started_at,
           make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS event_count,
           count(*) FILTER (page = 'NextSong') AS plays,
           first(page ORDER BY ts DESC, iteminsession DESC, page DESC) AS last_page
    FROM listen_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL"""

ACTIVE_USERS_ROLLING = f"""{with_ctes(PLAYS)},
    active AS (SELECT DISTINCT userid, play_date AS seen FROM play_rows WHERE userid IS NOT NULL)
    SELECT play_date, count(DISTINCT userid) FILTER (seen = play_date) AS users_1d,
           count(DISTINCT userid) FILTER (seen > play_date - 7) AS users_7d,
           count(DISTINCT userid) AS users_28d
    FROM (SELECT DISTINCT seen AS play_date FROM active)
         JOIN active ON seen BETWEEN play_date - 27 AND play_date
    GROUP BY play_date"""

DELIVERY_REPORT = """
    WITH originals AS (
        SELECT * EXCLUDE (arrived_at), min(arrived_at)::DATE AS first_day
        FROM listen_events GROUP BY ALL)
    SELECT arrival_date, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM originals WHERE first_day = arrival_date)
               AS repeated_rows,
           count(*) FILTER (delay > 3600000) AS late_rows, max(delay) AS max_delay_ms,
           count(*) - count(ts) AS undated_rows
    FROM (SELECT ts, arrived_at::DATE AS arrival_date, epoch_us(arrived_at) // 1000 - ts AS delay
          FROM listen_events)
    GROUP BY arrival_date"""
