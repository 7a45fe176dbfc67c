SELECT row_number() OVER () AS row_no FROM tenant_rows
