SELECT row_id, quantity, 2000 AS filler_length, NULL::BIGINT AS c1, 0 AS c2, 0::BIGINT AS c3 FROM tenant_rows
