"""DuckDB reference implementations of the corpus queries expressible in SQL, used in tests to check Spark results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id,
           list_distinct(list_transform(range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
                                        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

DEDUPLICATED_LINES_SQL = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, coalesce(source, '') AS host,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS host_pages, string_split(text, chr(10)) AS lines
    FROM documents),
numbered AS (SELECT page, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages),
judged AS (
    SELECT *, bare != '' AND n_pages >= 3 AND n_pages / host_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY host, bare) AS n_pages
          FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered))),
rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY page)
SELECT doc_id, source, text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped_lines, 0)::INT AS n_dropped_lines
FROM pages LEFT JOIN rebuilt USING (page)
"""
