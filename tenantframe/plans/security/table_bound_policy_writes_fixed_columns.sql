WITH mine AS (
    SELECT arg_min(tenant_id, session_id) AS own FROM session_details
    WHERE NOT read_all AND login_id IS NOT NULL AND tenant_id IS NOT NULL
), complete AS (
    SELECT DISTINCT * FROM row_writes WHERE tenant_id IS NOT NULL AND content_text IS NOT NULL
), merges AS (
    SELECT row_id, tenant_id, content_text AS new_text FROM complete WHERE write_kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
), reached AS (
    SELECT *, tenant_id = (FROM mine) AND row_state = 'draft' AS archived,
           tenant_id = (FROM mine) AND new_text IS NOT NULL AS merged
    FROM tenant_rows LEFT JOIN merges USING (row_id, tenant_id)
    WHERE (tenant_id = (FROM mine) AND row_id IN (SELECT row_id FROM row_writes WHERE write_kind = 'delete'))
        IS NOT TRUE
)
SELECT row_id, tenant_id, if(archived, 'archived', row_state) AS row_state,
       if(merged, new_text, content_text) AS content_text,
       CASE WHEN merged THEN 'merge' WHEN archived THEN 'update' ELSE 'none' END AS last_statement,
       if(merged OR archived, NULL, row_version) AS kept_version
FROM reached
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM tenant_rows) + row_number() OVER (ORDER BY write_id),
       tenant_id, NULL, content_text, 'append', NULL
FROM complete
WHERE write_kind = 'insert' AND tenant_id = (FROM mine)
