WITH attributed AS (
    SELECT request_id, row_id, r.tenant_id AS row_tenant_id, login_id,
           CASE WHEN login_id IS NULL THEN 'no_login'
                WHEN NOT coalesce(is_reader, is_owner, is_admin, false)
                     AND l.tenant_id IS DISTINCT FROM r.tenant_id THEN 'other_tenant' END AS finding
    FROM api_requests q
    JOIN tenant_rows r USING (row_id)
    LEFT JOIN logins l ON l.session_id = q.session_id AND l.login_at <= q.requested_at
    WHERE status_code < 400
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY login_at DESC, login_id DESC) = 1
)
SELECT * FROM attributed WHERE finding IS NOT NULL
