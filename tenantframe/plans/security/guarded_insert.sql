SELECT write_id, w.session_id, w.tenant_id,
       CASE WHEN s.session_id IS NULL THEN 'no_grant'
            WHEN s.read_all OR s.tenant_id = w.tenant_id THEN 'accepted'
            ELSE 'wrong_tenant' END AS outcome
FROM (SELECT DISTINCT * FROM row_writes WHERE write_kind = 'insert') w
LEFT JOIN session_details s ON s.session_id = w.session_id AND s.login_id = w.login_id
