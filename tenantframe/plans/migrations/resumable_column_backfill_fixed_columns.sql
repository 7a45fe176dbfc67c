SELECT row_id, length(content_text)::INT AS content_length, row_version FROM tenant_rows
