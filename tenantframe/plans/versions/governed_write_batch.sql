WITH screened AS (
    SELECT write_id, write_kind, write_at, w.row_id,
           CASE WHEN write_kind NOT IN ('insert', 'update', 'delete') THEN 'invalid'
                WHEN write_kind != 'delete'
                     AND (w.tenant_id IS NULL OR w.content_text IS NULL OR length(w.content_text) > 2000)
                    THEN 'invalid'
                WHEN write_kind != 'insert'
                     AND (r.row_id IS NULL OR (s.read_all OR s.tenant_id = r.tenant_id) IS NOT TRUE)
                    THEN 'not_found'
                WHEN write_kind != 'delete' AND (s.read_all OR s.tenant_id = w.tenant_id) IS NOT TRUE
                    THEN 'refused'
                WHEN write_kind = 'insert' AND home_id IS NULL THEN 'no_shard'
                WHEN write_kind != 'insert' AND read_version IS DISTINCT FROM row_version THEN 'stale'
           END AS fault,
           home_id
    FROM (SELECT DISTINCT * FROM row_writes) w
    LEFT JOIN session_details s ON s.session_id = w.session_id AND s.login_id = w.login_id
    LEFT JOIN tenant_rows r ON r.row_id = w.row_id
    LEFT JOIN (SELECT tenant_id, shard_id AS home_id FROM tenants JOIN shards USING (shard_id)) h
        ON h.tenant_id = w.tenant_id
)
SELECT write_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN write_kind != 'insert' AND row_number() OVER rivals > 1 THEN 'conflict'
            ELSE 'applied' END AS outcome,
       CASE WHEN fault IS NULL AND write_kind = 'insert' THEN home_id END AS new_shard_id
FROM screened
WINDOW rivals AS (PARTITION BY row_id, fault, write_kind = 'insert' ORDER BY write_at, write_id)
