"""DuckDB reference implementations of the :mod:`queries` that can be fully expressed in SQL."""

REPEATED_WINDOW_REMOVAL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BOILERPLATE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, source, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM numbered
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), frequent AS (
    SELECT source, trimmed, true AS is_dropped
    FROM lines JOIN sites USING (source)
    WHERE trimmed <> ''
    GROUP BY source, trimmed, site_pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / site_pages > 0.02
), cleaned AS (
    SELECT doc_id, count(is_dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_dropped IS NULL), '') AS text
    FROM lines LEFT JOIN frequent USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, n_chars,
       coalesce(n_dropped_lines, 0)::INTEGER AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
