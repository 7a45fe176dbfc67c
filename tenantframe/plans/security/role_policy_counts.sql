SELECT principal, is_owner IS TRUE AS is_member,
       CASE WHEN is_owner THEN (SELECT count(*) FROM tenant_rows) ELSE 0 END AS visible_rows
FROM logins
QUALIFY row_number() OVER (PARTITION BY principal ORDER BY login_at DESC, login_id DESC) = 1
