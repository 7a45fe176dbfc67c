WITH flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM row_writes w WHERE write_kind = 'delete' AND w.row_id = r.row_id) AS removed
    FROM tenant_rows r
)
SELECT c.tenant_id, count(*) AS current_rows, count(*) FILTER (NOT c.removed) AS proposed_rows,
       count(*) FILTER (NOT c.removed AND p.removed) AS violations, violations = 0 AS published,
       CASE WHEN violations = 0 THEN proposed_rows ELSE current_rows END AS live_rows
FROM flagged c LEFT JOIN flagged p ON p.row_id = c.parent_row_id AND p.tenant_id = c.tenant_id
GROUP BY c.tenant_id
