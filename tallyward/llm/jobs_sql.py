"""Brute-force DuckDB reference queries for the jobs that can be expressed in SQL."""

from tallyward.llm.quality_rules import INSULTS

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM common c JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * c.n >= 75 * (a.n + b.n - c.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS t,
        regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        list_filter(
            string_split(t, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 6)) AS start,
        unnest(list_transform(range(1, len(w) - 6), lambda i: w[i:i + 7])) AS wording
    FROM parts
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
),
signals AS (
    SELECT doc_id, host, len(w) AS n_words,
        length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(t, '!')) AS n_exclamations,
        len(list_filter(
            regexp_extract_all(lower(t), '[\pL\pN\pM_]+'), lambda x: x IN {INSULTS}
        )) AS n_blocked_words,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words
    FROM parts LEFT JOIN covered USING (doc_id)
),
ruled AS MATERIALIZED (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
            if(n_symbols > 1 AND 100 * n_symbols > 10 * n_words, 'symbols', NULL),
            if(n_exclamations > 1 AND 100 * n_exclamations > 25 * n_words, 'shouting', NULL),
            if(n_dup_lines > 1 AND 100 * n_dup_lines > 35 * n_lines, 'repeated_lines', NULL),
            if(n_blocked_words > 1 AND 200 * n_blocked_words > n_words, 'abusive', NULL)
        ) AS failed_rules
    FROM signals
),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules != '') AS failed
    FROM ruled WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(failed / n) OVER () AS mean, var_pop(failed / n) OVER () AS variance,
        avg(1 / n) OVER () AS noise
    FROM hosts
),
rates AS (
    SELECT host, variance / nullif(mean * (1 - mean), 0) - noise AS excess,
        if(excess > 0, least(1000, greatest(2, (1 - noise) / excess - 1)), 1000) AS weight,
        round((failed + weight * mean) / (n + weight), 6) AS host_failure_rate,
        host_failure_rate > 0.6 AS is_rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND is_rejected IS NOT TRUE AS kept, failed_rules, host, host_failure_rate,
    is_rejected IS TRUE AS host_rejected
FROM ruled LEFT JOIN rates USING (host)
"""
