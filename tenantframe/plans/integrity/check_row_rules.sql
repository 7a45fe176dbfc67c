SELECT write_id, 'known_kind' AS rule_name FROM row_writes WHERE write_kind NOT IN ('insert', 'update', 'delete')
UNION SELECT write_id, 'content_fits' FROM row_writes WHERE length(content_text) > 2000
UNION SELECT write_id, 'read_before_write' FROM row_writes WHERE read_at > write_at
UNION SELECT write_id, 'row_named' FROM row_writes WHERE write_kind != 'insert' AND row_id IS NULL
