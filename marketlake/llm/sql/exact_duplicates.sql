WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id IS NOT DISTINCT FROM first(doc_id) OVER best AS kept, sha256(squeezed) AS text_sha256
FROM keyed
WINDOW best AS (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id NULLS LAST)
