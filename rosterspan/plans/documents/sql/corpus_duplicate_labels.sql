-- Documents grouped by their whole text.
SELECT
    min(doc_id) AS doc_id, count(*) AS copies,
    count(DISTINCT source) AS collections, count(DISTINCT lang) AS tracks, count(DISTINCT quality) AS buckets,
    collections > 1 OR tracks > 1 OR buckets > 1 AS conflict
FROM documents LEFT JOIN labels USING (doc_id)
WHERE text IS NOT NULL
GROUP BY text
