SELECT row_id, tenant_id, updated_at, ref_code, quantity FROM tenant_rows WHERE row_state = 'active'
