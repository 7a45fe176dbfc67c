WITH creates AS (
    SELECT * FROM index_changes WHERE change_kind = 'create'
), parts AS (
    SELECT change_id, shard_id, part.* FROM (SELECT *, unnest(new_columns) AS part FROM creates)
)
SELECT change_id, 'no_columns' AS problem, shard_id FROM creates WHERE coalesce(len(new_columns), 0) = 0
UNION
SELECT change_id, 'null_field', shard_id FROM parts
WHERE column_name IS NULL OR key_ordinal IS NULL OR is_descending IS NULL OR is_included IS NULL
UNION
SELECT change_id, 'negative_ordinal', shard_id FROM parts WHERE key_ordinal < 0
UNION
SELECT change_id, 'repeated_column', shard_id FROM parts WHERE column_name IS NOT NULL
GROUP BY change_id, shard_id, column_name HAVING count(*) > 1
UNION
SELECT change_id, 'repeated_ordinal', shard_id FROM parts WHERE key_ordinal > 0
GROUP BY change_id, shard_id, key_ordinal HAVING count(*) > 1
