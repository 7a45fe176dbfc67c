WITH latest AS (
    SELECT session_id, login_id, tenant_id, coalesce(is_reader, is_owner, is_admin, false) AS read_all
    FROM logins
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY login_at DESC, login_id DESC) = 1
)
SELECT l.*,
       CASE WHEN s.session_id IS NULL THEN 'inserted'
            WHEN s.login_id IS DISTINCT FROM l.login_id OR s.tenant_id IS DISTINCT FROM l.tenant_id
                 OR s.read_all != l.read_all THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM latest l LEFT JOIN session_details s ON s.session_id = l.session_id
UNION ALL
SELECT session_id, login_id, tenant_id, read_all, 'unchanged'
FROM session_details ANTI JOIN latest USING (session_id)
