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
), afterwards AS (
    SELECT change_id, a.schema_name, a.object_name,
           CASE WHEN (a.schema_name, a.object_name, a.index_name) != (c.schema_name, c.object_name, c.index_name)
                     OR a.index_name IS NULL OR change_kind NOT IN ('create', 'drop', 'rename') THEN a.index_name
                WHEN change_kind = 'rename' THEN new_name END AS index_name,
           column_name, key_ordinal, is_included, is_descending, true AS is_met
    FROM index_changes c JOIN actual a USING (shard_id)
    UNION
    SELECT change_id, schema_name, object_name, index_name,
           part.column_name, part.key_ordinal, part.is_included, part.is_descending, true
    FROM (SELECT *, unnest(new_columns) AS part FROM index_changes WHERE change_kind = 'create')
), tested AS (
    SELECT change_id, was_met IS TRUE AS was_met, is_met IS TRUE AS is_met
    FROM (SELECT change_id, shard_id, required.* FROM index_changes, required)
    LEFT JOIN (SELECT DISTINCT *, true AS was_met FROM actual)
        USING (shard_id, schema_name, object_name, index_name, column_name, key_ordinal, is_included, is_descending)
    LEFT JOIN afterwards
        USING (change_id, schema_name, object_name, index_name, column_name, key_ordinal, is_included, is_descending)
)
SELECT change_id, count(*) FILTER (NOT was_met) AS violations_before,
       count(*) FILTER (was_met AND NOT is_met) AS broken, count(*) FILTER (is_met AND NOT was_met) AS repaired,
       CASE WHEN bool_or(NOT is_met) THEN 'blocked' ELSE 'allowed' END AS verdict
FROM index_changes LEFT JOIN tested USING (change_id)
GROUP BY change_id
