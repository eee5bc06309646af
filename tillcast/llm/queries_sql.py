"""DuckDB reference queries for the parts of the corpus query results that can be expressed in SQL."""

BASE_PHRASE_POSITIONS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER onwards = 'by' THEN 'cc-by'
        WHEN [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

EXACT_NEIGHBOURS = """
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_inner_product(asked.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
    FROM embeddings AS asked JOIN embeddings AS other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""

DOCUMENT_SIZES = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"
