WITH live AS (
    SELECT row_id, max(unsigned - (unsigned >> 63 << 64))::BIGINT AS live_version
    FROM (
        SELECT row_id, ('0x' || hex(version_bytes))::UBIGINT::HUGEINT AS unsigned
        FROM api_requests WHERE row_id IS NOT NULL AND octet_length(version_bytes) = 8
    )
    GROUP BY row_id
)
SELECT row_id, live_version, row_version AS restored_version,
       CASE WHEN row_version IS NULL THEN 'missing' ELSE 'behind' END AS finding
FROM live LEFT JOIN tenant_rows USING (row_id)
WHERE row_version IS NULL OR row_version < live_version
