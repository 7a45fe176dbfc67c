SELECT row_id, 'ref_code' AS column_name, tenant_id FROM tenant_rows WHERE ref_code IS NULL
UNION ALL SELECT row_id, 'row_state', tenant_id FROM tenant_rows WHERE row_state IS NULL
UNION ALL SELECT row_id, 'owner_name', tenant_id FROM tenant_rows WHERE owner_name IS NULL
UNION ALL SELECT row_id, 'quantity', tenant_id FROM tenant_rows WHERE quantity IS NULL
UNION ALL SELECT row_id, 'updated_at', tenant_id FROM tenant_rows WHERE updated_at IS NULL
