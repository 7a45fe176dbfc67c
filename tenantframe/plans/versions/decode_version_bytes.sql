WITH spelled AS (
    SELECT DISTINCT request_id, CASE WHEN octet_length(version_bytes) = 8 THEN hex(version_bytes) END AS version_hex
    FROM api_requests
), unsigned AS (
    SELECT *, ('0x' || version_hex)::UBIGINT::HUGEINT AS whole, ('0x' || right(version_hex, 8))::BIGINT AS low
    FROM spelled
)
SELECT request_id, (whole - (whole >> 63 << 64))::BIGINT AS version_no,
       coalesce(version_no, 0) AS version_or_zero, (low - (low >> 31 << 32))::INT AS low_int, version_hex
FROM unsigned
