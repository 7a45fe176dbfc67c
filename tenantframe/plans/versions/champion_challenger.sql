WITH queued AS (
    SELECT w.*, row_version FROM row_writes w JOIN tenant_rows USING (row_id)
    WHERE write_kind IN ('update', 'delete')
), champion AS (
    SELECT * FROM queued
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
), challenger AS (
    SELECT * FROM queued WHERE read_version = row_version
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at, write_id) = 1
)
SELECT row_id,
       CASE WHEN a.write_kind IS NULL THEN r.content_text
            WHEN a.write_kind = 'update' THEN a.content_text END AS champion_text,
       CASE WHEN b.write_kind IS NULL THEN r.content_text
            WHEN b.write_kind = 'update' THEN b.content_text END AS challenger_text,
       CASE WHEN b.write_kind = 'delete' THEN 'missing'
            WHEN a.write_kind = 'delete' THEN 'extra'
            WHEN champion_text IS DISTINCT FROM challenger_text THEN 'changed'
            ELSE 'same' END AS verdict
FROM tenant_rows r LEFT JOIN champion a USING (row_id) LEFT JOIN challenger b USING (row_id)
WHERE (a.write_kind = 'delete' AND b.write_kind = 'delete') IS NOT TRUE
