WITH last_writes AS (
    SELECT * FROM row_writes WHERE write_kind IN ('update', 'delete') AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
)
SELECT row_id, coalesce(w.tenant_id, r.tenant_id) AS tenant_id,
       coalesce(w.content_text, r.content_text) AS content_text,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN row_version IS NULL THEN 'created'
            ELSE 'updated' END AS merge_action,
       write_id AS last_write_id
FROM tenant_rows r FULL JOIN last_writes w USING (row_id)
WHERE write_kind IS DISTINCT FROM 'delete'
