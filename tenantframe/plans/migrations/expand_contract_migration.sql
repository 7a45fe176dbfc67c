SELECT row_id, amount_text,
       CASE WHEN regexp_full_match(trim(amount_text, ' '), '-?[0-9]{1,15}(\.[0-9]{1,2})?')
            THEN (trim(amount_text, ' ')::DECIMAL(30, 2) * 100)::BIGINT END AS amount_cents,
       CASE WHEN amount_cents < 0 THEN '-' ELSE '' END || (abs(amount_cents) // 100) || '.'
           || lpad((abs(amount_cents) % 100)::VARCHAR, 2, '0') AS back_text,
       CASE WHEN amount_text IS NULL THEN 'no_value'
            WHEN amount_cents IS NULL THEN 'unconvertible'
            WHEN back_text = amount_text THEN 'exact'
            ELSE 'reformatted' END AS verdict
FROM tenant_rows
