SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY row_version DESC, row_id))::INT AS rank_no,
       row_id, row_version, content_text
FROM tenant_rows SEMI JOIN tenants USING (tenant_id)
QUALIFY rank_no <= 100
