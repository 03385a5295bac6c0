SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, CAST(i * 462 AS INTEGER) AS start, substring(text, i * 462 + 1, 512) AS chunk
FROM documents, range(0, CAST(ceil(length(text) / 462.0) AS BIGINT)) t(i)
WHERE text IS NOT NULL AND length(text) > 0 AND i * 462 < length(text)
