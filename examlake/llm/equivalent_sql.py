"""DuckDB reference SQL defining the exact results of selected queries. Assumes unique ids."""

BOILERPLATE_FREE_TEXTS = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13) || chr(160)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))),
pages AS (
    SELECT DISTINCT source, parts FROM (
        SELECT d.source, list(bare ORDER BY place) FILTER (bare <> '') AS parts
        FROM documents d LEFT JOIN lines USING (doc_id) GROUP BY doc_id, d.source)),
boilerplate AS (
    SELECT source, bare FROM (
        SELECT source, unnest(list_distinct(parts)) AS bare, host_pages
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS host_pages FROM pages))
    GROUP BY source, bare, host_pages HAVING count(*) > 1 AND count(*) / host_pages > 0.05),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM lines l
    LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id)
SELECT doc_id, source, c.text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned c USING (doc_id)
"""

REPEATED_SPANS = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS gram, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY gram) AS seen FROM windows),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (
    SELECT is_item, id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM texts),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS gram
    FROM words),
windows AS (SELECT id AS item_id, gram FROM ahead WHERE is_item AND (place = 1 OR len(gram) = 10)),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(w.gram))) AS hit
    FROM ahead a JOIN windows w ON a.word = w.gram[1] AND a.gram[:len(w.gram)] = w.gram
    WHERE NOT is_item),
found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, coalesce(len(parts), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""
