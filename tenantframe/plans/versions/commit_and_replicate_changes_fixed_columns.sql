WITH queued AS (
    SELECT DISTINCT *, 1 + (received_at >= '2024-03-18 08:00')::INT + (received_at >= '2024-03-18 16:00')::INT AS run_no
    FROM row_writes
), edits AS (
    SELECT run_no, row_id, write_id, write_kind, r.tenant_id, if(write_kind = 'delete', NULL, w.content_text) AS text
    FROM queued w JOIN tenant_rows r USING (row_id)
    WHERE write_kind = 'delete' OR (write_kind = 'update' AND w.content_text IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY run_no, row_id ORDER BY write_at DESC, write_id DESC) = 1
)
SELECT run_no, row_id, write_id, write_kind, tenant_id, text AS content_text
FROM edits e
WHERE NOT EXISTS (FROM edits d WHERE d.row_id = e.row_id AND d.run_no < e.run_no AND d.write_kind = 'delete')
UNION ALL
SELECT run_no, (SELECT coalesce(max(row_id), 0) FROM tenant_rows) + row_number() OVER (ORDER BY run_no, write_id),
       write_id, write_kind, tenant_id, content_text
FROM queued
WHERE write_kind = 'insert' AND tenant_id IS NOT NULL AND content_text IS NOT NULL
