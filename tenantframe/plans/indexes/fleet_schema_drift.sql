WITH found AS (
    SELECT shard_id, schema_name, object_name, part.column_name,
           part.type_name || CASE WHEN part.is_nullable THEN ' null' ELSE ' not null' END AS form
    FROM (SELECT *, unnest(object_columns) AS part FROM catalog_objects WHERE NOT is_system)
), forms AS (
    SELECT shard_id, schema_name, object_name, column_name, coalesce(form, 'absent') AS found_form
    FROM (
        FROM (SELECT DISTINCT shard_id FROM catalog_objects),
             (SELECT DISTINCT schema_name, object_name, column_name FROM found)
    ) LEFT JOIN found USING (shard_id, schema_name, object_name, column_name)
), usual AS (
    SELECT schema_name, object_name, column_name, first(found_form ORDER BY votes DESC, found_form) AS usual_form
    FROM (SELECT * EXCLUDE (shard_id), count(*) AS votes FROM forms GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM forms JOIN usual USING (schema_name, object_name, column_name) WHERE found_form != usual_form
