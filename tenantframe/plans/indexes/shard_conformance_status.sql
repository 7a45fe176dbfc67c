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
), named AS (
    SELECT *, list_transform(
        names, lambda n: translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS folded
    FROM (
        SELECT *, [schema_name, object_name, index_name, column_name] AS names
        FROM (FROM required UNION ALL BY NAME FROM actual) WHERE column_name IS NOT NULL
    )
), met AS (
    SELECT a.shard_id, r.desired_id, bool_or(a.names = r.names) AS exactly
    FROM named r JOIN named a USING (folded, key_ordinal, is_included, is_descending)
    WHERE r.desired_id IS NOT NULL AND a.shard_id IS NOT NULL
    GROUP BY ALL
), unmet AS (
    SELECT shard_id, count(*) AS entries, count(DISTINCT (schema_name, object_name, index_name)) AS indexes,
           count(*) FILTER (exactly IS NULL) AS in_any_case
    FROM (SELECT * FROM shards, required) LEFT JOIN met USING (shard_id, desired_id)
    WHERE exactly IS NOT TRUE
    GROUP BY shard_id
)
SELECT shard_id, entries IS NULL AS conforms, coalesce(entries, 0) AS violations,
       coalesce(indexes, 0) AS broken_indexes, coalesce(in_any_case, 0) AS violations_any_case
FROM shards LEFT JOIN unmet USING (shard_id)
