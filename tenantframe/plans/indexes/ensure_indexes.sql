WITH required AS (
    SELECT c.*
    FROM desired_state c
    SEMI JOIN (SELECT * FROM desired_state WHERE entry_kind = 'index') USING (schema_name, object_name, index_name)
    WHERE c.entry_kind = 'column'
), actual AS (
    SELECT shard_id, schema_name, object_name, index_name,
           list_filter(object_columns, lambda c: c.column_id = part.column_id)[1].column_name AS column_name,
           part.key_ordinal, part.is_included, part.is_descending
    FROM (SELECT *, unnest(index_columns) AS part FROM catalog_indexes)
    JOIN catalog_objects USING (shard_id, object_id)
    WHERE NOT is_system
)
SELECT shard_id, desired_id, 'ERROR' AS outcome, schema_name, object_name, index_name, column_name,
       key_ordinal, is_included, is_descending
FROM (SELECT * FROM shards, required)
ANTI JOIN actual
    USING (shard_id, schema_name, object_name, index_name, column_name, key_ordinal, is_included, is_descending)
