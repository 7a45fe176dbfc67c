WITH updates AS (
    SELECT * FROM row_writes WHERE write_kind = 'update' AND content_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
)
SELECT row_id, r.tenant_id, coalesce(u.content_text, r.content_text) AS content_text,
       CASE WHEN write_id IS NULL THEN 'kept' ELSE 'updated' END AS row_change,
       CASE WHEN write_id IS NULL THEN row_version END AS kept_version
FROM tenant_rows r LEFT JOIN updates u USING (row_id)
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM tenant_rows) + row_number() OVER (ORDER BY write_id),
       tenant_id, content_text, 'inserted', NULL
FROM (SELECT DISTINCT * FROM row_writes)
WHERE write_kind = 'insert' AND tenant_id IS NOT NULL AND content_text IS NOT NULL
