WITH begun AS (
    SELECT row_id, tenant_id, NULL::BIGINT AS write_id, content_text, false AS is_deleted, NULL::TIMESTAMP AS write_at
    FROM tenant_rows
    UNION ALL
    SELECT row_id, r.tenant_id, write_id, w.content_text, write_kind = 'delete', write_at
    FROM (SELECT DISTINCT * FROM row_writes WHERE write_kind IN ('update', 'delete')) w
    JOIN tenant_rows r USING (row_id)
    QUALIFY count(*) FILTER (write_kind = 'delete') OVER (
        PARTITION BY row_id ORDER BY write_at, write_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT row_id, row_number() OVER life - 1 AS state_no, tenant_id, write_id,
       CASE WHEN NOT is_deleted THEN last_value(content_text IGNORE NULLS) OVER life END AS content_text,
       is_deleted, write_at AS valid_from, lead(write_at) OVER life AS valid_to
FROM begun
WINDOW life AS (PARTITION BY row_id ORDER BY write_at NULLS FIRST, write_id)
