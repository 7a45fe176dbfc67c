WITH callers AS (
    SELECT * FROM session_details
    WHERE login_id IS NOT NULL AND tenant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY read_all ORDER BY session_id) = 1
)
SELECT session_id, unnest(['either', 'union', 'session_first']) AS form_name, read_all,
       (SELECT count(*) FROM tenant_rows r WHERE c.read_all OR r.tenant_id = c.tenant_id) AS all_rows,
       (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = c.tenant_id) AS own_rows
FROM callers c
