SELECT row_id, shard_id, row_version, content_text,
       row_number() OVER (PARTITION BY shard_id ORDER BY row_version, row_id) AS change_no,
       max(row_version) OVER (PARTITION BY shard_id) AS next_synced_version
FROM tenant_rows LEFT JOIN shards USING (shard_id)
WHERE synced_version IS NULL OR row_version > synced_version
