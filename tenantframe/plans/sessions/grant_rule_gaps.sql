SELECT login_id, principal,
       CASE WHEN is_reader IS NOT NULL THEN 'reader' WHEN is_owner IS NOT NULL THEN 'owner' END AS hidden_by,
       CASE WHEN is_owner THEN 'owner' WHEN is_admin THEN 'admin' END AS hidden_role
FROM logins
WHERE (is_reader OR is_owner OR is_admin) AND NOT coalesce(is_reader, is_owner, is_admin)
