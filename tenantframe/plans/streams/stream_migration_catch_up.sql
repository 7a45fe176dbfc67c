WITH updates AS (
    SELECT * FROM row_writes WHERE write_kind = 'update' AND content_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
)
SELECT row_id, coalesce(u.content_text, r.content_text) AS content_text,
       strlen(coalesce(u.content_text, r.content_text)) AS content_bytes, write_id AS last_write_id
FROM tenant_rows r LEFT JOIN updates u USING (row_id)
