SELECT desired_id, entry_kind,
       CASE WHEN entry_kind NOT IN ('index', 'column') THEN 'unknown_kind'
            WHEN NOT bool_or(entry_kind = 'column') OVER same_index THEN 'no_columns'
            WHEN NOT bool_or(entry_kind = 'index') OVER same_index THEN 'no_header'
            ELSE 'checked' END AS coverage,
       (SELECT count(DISTINCT shard_id) FROM catalog_indexes i JOIN catalog_objects o USING (shard_id, object_id)
        WHERE NOT is_system AND o.schema_name = d.schema_name AND o.object_name = d.object_name
          AND i.index_name = d.index_name) AS shards_with_index
FROM desired_state d
WINDOW same_index AS (PARTITION BY schema_name, object_name, index_name)
