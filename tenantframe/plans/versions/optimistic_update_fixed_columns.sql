WITH updates AS (
    SELECT DISTINCT write_id, row_id, write_at, read_version, row_version
    FROM row_writes LEFT JOIN tenant_rows USING (row_id)
    WHERE write_kind = 'update'
), winners AS (
    SELECT row_id, first(write_id ORDER BY write_at, write_id) AS winner_write_id
    FROM updates WHERE read_version = row_version GROUP BY row_id
)
SELECT write_id, row_id,
       CASE WHEN row_version IS NULL THEN 'missing'
            WHEN read_version IS DISTINCT FROM row_version THEN 'stale'
            WHEN write_id = winner_write_id THEN 'applied'
            ELSE 'conflict' END AS outcome,
       winner_write_id
FROM updates LEFT JOIN winners USING (row_id)
