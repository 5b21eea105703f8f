"""DuckDB queries for the corpus results expressible in SQL, using views named after the tables."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT
        is_item, id, row_number() OVER () AS serial,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
placed AS (
    SELECT
        is_item, id, serial, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
windows AS MATERIALIZED (
    SELECT id::TEXT AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
),
candidates AS (
    SELECT serial, place, run[:width] AS run
    FROM runs
    JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
    WHERE NOT is_item
),
hit_words AS (
    SELECT serial, item_id, unnest(range(place, place + len(run))) AS place
    FROM candidates
    JOIN windows USING (run)
),
hits AS (
    SELECT
        serial,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY serial
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.serial IS NOT NULL AS contaminated
FROM split
LEFT JOIN hits ON hits.serial = split.serial
WHERE NOT is_item
"""
