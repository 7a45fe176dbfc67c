SELECT session_id, read_all, tenant_id,
       (SELECT count(*) FROM tenant_rows r
        WHERE s.login_id IS NOT NULL AND (s.read_all OR r.tenant_id = s.tenant_id)) AS visible_rows
FROM session_details s
