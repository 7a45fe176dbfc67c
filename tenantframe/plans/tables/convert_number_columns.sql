SELECT row_id, amount NOT BETWEEN -32768 AND 32767 AS overflows,
       CASE WHEN amount BETWEEN -32768 AND 32767 THEN amount END::SMALLINT AS small_quantity,
       amount != 0 AS has_quantity, (abs(amount) % 32767)::INT AS bucket_no
FROM (SELECT row_id, coalesce(quantity, 0)::BIGINT AS amount FROM tenant_rows)
