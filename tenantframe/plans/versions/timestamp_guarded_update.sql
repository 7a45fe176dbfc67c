WITH RECURSIVE saves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY write_at, write_id) AS turn
    FROM (SELECT DISTINCT * FROM row_writes WHERE write_kind = 'update')
), steps(row_id, turn, write_id, accepted, stamp_after, lost_write_id, last_id, last_at) AS (
    SELECT row_id, 0::BIGINT, NULL::BIGINT, false, updated_at, NULL::BIGINT, NULL::BIGINT, NULL::TIMESTAMP
    FROM tenant_rows
    UNION ALL
    SELECT s.row_id, s.turn, s.write_id, (s.read_stamp = p.stamp_after) IS TRUE AS passes,
           CASE WHEN passes THEN coalesce(s.new_stamp, p.stamp_after) ELSE p.stamp_after END,
           CASE WHEN passes AND p.last_at > s.read_at THEN p.last_id END,
           CASE WHEN passes THEN s.write_id ELSE p.last_id END,
           CASE WHEN passes THEN s.write_at ELSE p.last_at END
    FROM steps p JOIN saves s ON s.row_id = p.row_id AND s.turn = p.turn + 1
)
SELECT write_id, row_id, accepted, stamp_after, lost_write_id FROM steps WHERE turn > 0
