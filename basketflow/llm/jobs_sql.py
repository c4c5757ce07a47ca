"""DuckDB queries over the input tables for the corpus job results that can be expressed in SQL."""

LICENSE_BASE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
labelled AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
                THEN 'gpl' END AS label
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN labelled USING (doc_id) GROUP BY ALL
"""
