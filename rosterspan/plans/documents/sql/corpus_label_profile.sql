-- Document counts and sizes per combination of labels.
SELECT
    source AS collection, lang AS track, quality AS bucket, count(*) AS documents,
    min(strlen(text)) AS min_bytes, max(strlen(text)) AS max_bytes, sum(strlen(text))::BIGINT AS total_bytes
FROM documents LEFT JOIN labels USING (doc_id)
GROUP BY ALL
