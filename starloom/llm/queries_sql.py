"""Brute-force DuckDB SQL reference implementations of two corpus queries, assuming unique ids."""


def _words(pattern: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = "abcdefghijklmnopqrstuvwxyz"
    return f"regexp_extract_all(translate(coalesce(text, ''), '{upper}', '{lower}'), '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_BARE_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
members AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM members a JOIN members b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other
    FROM reachable JOIN links ON links.doc_id = reachable.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_BARE_WORDS} AS words FROM benchmark),
patterns AS (
    SELECT item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM split, (SELECT DISTINCT width FROM patterns)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM passages JOIN patterns USING (width, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)"""
