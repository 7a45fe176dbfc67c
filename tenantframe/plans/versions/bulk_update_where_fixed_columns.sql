SELECT row_id, was_matched,
       CASE WHEN was_matched THEN 'archived' ELSE r.row_state END AS row_state,
       CASE WHEN was_matched THEN 'draft:' || coalesce(r.ref_code, '') ELSE r.ref_code END AS ref_code,
       CASE WHEN was_matched THEN TIMESTAMP '2024-03-19' ELSE r.updated_at END AS updated_at
FROM (
    SELECT *, (row_state = 'draft' AND updated_at < TIMESTAMP '2024-01-01') IS TRUE AS was_matched FROM tenant_rows
) r
