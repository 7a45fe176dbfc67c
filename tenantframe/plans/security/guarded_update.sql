SELECT write_id, r.tenant_id AS old_tenant_id, coalesce(w.tenant_id, r.tenant_id) AS new_tenant_id,
       CASE WHEN r.row_id IS NULL OR (s.read_all OR s.tenant_id = r.tenant_id) IS NOT TRUE THEN 'no_rows'
            WHEN (s.read_all OR s.tenant_id = new_tenant_id) IS NOT TRUE THEN 'refused'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM row_writes WHERE write_kind = 'update') w
LEFT JOIN session_details s ON s.session_id = w.session_id AND s.login_id = w.login_id
LEFT JOIN tenant_rows r ON r.row_id = w.row_id
