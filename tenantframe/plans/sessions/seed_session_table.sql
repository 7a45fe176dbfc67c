WITH possible AS (
    SELECT range AS session_id FROM range(1, 32768)
    UNION SELECT session_id FROM session_details
    UNION SELECT session_id FROM logins
)
SELECT session_id, false AS read_all, NULL::BIGINT AS tenant_id, NULL::BIGINT AS login_id,
       (s.read_all OR s.tenant_id IS NOT NULL) IS TRUE AS revoked
FROM possible LEFT JOIN session_details s USING (session_id)
