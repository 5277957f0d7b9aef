"""Brute-force DuckDB reference queries for the corpus results that can be expressed in SQL."""

DOCUMENT_BYTES = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"

SOURCE_WORDS = r"""
SELECT doc_id, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size,
       sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents"""

SIMILARITY_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, words[place:place + 4] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    FROM links
    UNION SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.partner
)
SELECT doc_id, min(partner) AS class_id,
       (SELECT count(*) - 1 FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id"""
