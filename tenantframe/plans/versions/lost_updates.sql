SELECT write_id, row_id, lag(write_id) OVER saves AS lost_write_id,
       (lag(login_id) OVER saves = login_id) IS TRUE AS same_login
FROM (SELECT DISTINCT * FROM row_writes WHERE write_kind = 'update' AND row_id IS NOT NULL)
WINDOW saves AS (PARTITION BY row_id ORDER BY write_at, write_id)
QUALIFY lag(write_at) OVER saves > read_at
