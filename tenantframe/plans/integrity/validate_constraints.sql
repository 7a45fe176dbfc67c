WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, row_id) AS same_key,
           count(*) OVER (PARTITION BY tenant_id, ref_code) AS same_code,
           tenant_id IN (SELECT tenant_id FROM tenants) AS listed
    FROM tenant_rows
), counts AS (
    SELECT 0::BIGINT AS always_true,
           count(*) FILTER (same_key > 1) AS pk_row,
           count(*) FILTER (same_code > 1) AS uq_ref,
           count(*) FILTER (content_text IS NULL) AS nn_content,
           count(*) FILTER (owner_name IS NULL) AS nn_owner,
           count(*) FILTER (quantity < 0) AS ck_quantity,
           count(*) FILTER (length(content_text) > 2000) AS ck_content,
           count(*) FILTER (NOT listed) AS fk_tenant
    FROM tested
)
SELECT *, violations = 0 AS is_trusted
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME constraint_name VALUE violations)
