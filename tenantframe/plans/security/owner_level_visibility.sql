SELECT login_id, read_all,
       (SELECT count(*) FROM tenant_rows r
        WHERE l.read_all OR (r.tenant_id = l.tenant_id AND r.owner_name = l.principal)) AS visible_rows,
       (SELECT count(*) FROM tenant_rows r
        WHERE NOT l.read_all AND r.tenant_id = l.tenant_id
          AND r.owner_name IS DISTINCT FROM l.principal) AS withheld_rows
FROM (SELECT *, coalesce(is_reader, is_owner, is_admin, false) AS read_all FROM logins) l
