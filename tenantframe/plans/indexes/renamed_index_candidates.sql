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
), stand_ins AS (
    SELECT shard_id, schema_name, object_name, r.index_name, a.index_name AS found_name
    FROM (SELECT *, count(*) OVER (PARTITION BY schema_name, object_name, index_name) AS size FROM required) r
    JOIN actual a USING (schema_name, object_name, column_name, key_ordinal, is_included, is_descending)
    WHERE a.index_name IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT desired_id) = max(size)
)
SELECT * FROM stand_ins ANTI JOIN actual USING (shard_id, schema_name, object_name, index_name)
