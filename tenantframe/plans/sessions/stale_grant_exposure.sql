WITH latest AS (
    SELECT *, coalesce(is_reader, is_owner, is_admin, false) AS read_all FROM logins
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY login_at DESC, login_id DESC) = 1
), measured AS (
    SELECT session_id, l.login_id AS current_login_id,
           (SELECT count(*) FROM tenant_rows r
            WHERE (s.read_all OR r.tenant_id = s.tenant_id)
              AND (l.read_all OR r.tenant_id = l.tenant_id) IS NOT TRUE) AS exposed_rows,
           (SELECT count(*) FROM tenant_rows r
            WHERE (l.read_all OR r.tenant_id = l.tenant_id)
              AND (s.read_all OR r.tenant_id = s.tenant_id) IS NOT TRUE) AS hidden_rows
    FROM session_details s JOIN latest l USING (session_id)
)
SELECT * FROM measured WHERE exposed_rows > 0 OR hidden_rows > 0
