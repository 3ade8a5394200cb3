"""DuckDB reference SQL for some of the `queries`, run against views named after the tables."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS pieces FROM documents)
), bare AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines
), boilerplate AS (
    SELECT bare.source, bare.bare
    FROM bare JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) AS host
        ON host.source IS NOT DISTINCT FROM bare.source
    WHERE bare.bare <> ''
    GROUP BY bare.source, bare.bare, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) * 100 > pages * 2
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM bare LEFT JOIN boilerplate AS b
        ON b.source IS NOT DISTINCT FROM bare.source AND b.bare = bare.bare
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped_lines, 0) AS n_dropped_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER best = 1 AS kept,
    sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
WINDOW best AS (PARTITION BY bare ORDER BY length DESC, doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ) JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, count(*) AS n_links FROM links GROUP BY one) USING (doc_id)
"""
