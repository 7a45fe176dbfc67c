SELECT session_id, login_id, tenant_id, coalesce(is_reader, is_owner, is_admin, false) AS read_all,
       count(*) OVER (PARTITION BY session_id) AS login_count
FROM logins
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY login_at DESC, login_id DESC) = 1
