WITH RECURSIVE flagged AS MATERIALIZED (
    SELECT *, tenant_id IN (SELECT tenant_id FROM tenants WHERE erase_requested_at IS NOT NULL)
              OR EXISTS (SELECT 1 FROM row_writes w WHERE write_kind = 'delete' AND w.row_id = r.row_id) AS marked
    FROM tenant_rows r
), doomed AS (
    SELECT row_id, tenant_id, row_id AS cause_row_id, 0 AS link_count FROM flagged WHERE marked
    UNION ALL
    SELECT c.row_id, c.tenant_id, cause_row_id, link_count + 1
    FROM doomed p JOIN flagged c ON c.parent_row_id = p.row_id AND NOT c.marked
)
SELECT * FROM doomed
