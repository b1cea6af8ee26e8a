"""Unoptimized DuckDB reference queries that define the expected output of selected jobs."""

BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)])
            AS spelling
    FROM split, sizes
    WHERE NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (spelling)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS holder
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to, true AS intact
FROM payloads
"""
