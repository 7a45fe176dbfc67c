SELECT row_id, write_id AS last_write_id, write_kind = 'delete' AS is_deleted,
       CASE WHEN write_kind = 'update' THEN content_text END AS content_text,
       count(*) OVER (PARTITION BY row_id) AS write_count
FROM (SELECT DISTINCT * FROM row_writes WHERE row_id IS NOT NULL AND write_kind IN ('update', 'delete'))
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY write_at DESC, write_id DESC) = 1
