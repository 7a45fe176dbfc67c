SELECT shard_id, object_id, index_id, part.index_column_id, schema_name, object_name, index_name, index_type,
       is_unique, is_primary_key, is_unique_constraint, part.column_id,
       list_filter(object_columns, lambda c: c.column_id = part.column_id)[1].column_name AS column_name,
       part.key_ordinal, part.is_descending, part.is_included
FROM (SELECT *, unnest(index_columns) AS part FROM catalog_indexes)
JOIN catalog_objects USING (shard_id, object_id)
WHERE NOT is_system
