WITH flights AS (
    SELECT DISTINCT request_id, shard_id, tenant_id, requested_at, requested_at + to_milliseconds(duration_ms) AS ends
    FROM api_requests WHERE duration_ms > 0
), in_flight AS (
    SELECT shard_id, peak_at, tenant_id, count(*) AS held
    FROM (SELECT DISTINCT shard_id, requested_at AS peak_at FROM flights) JOIN flights USING (shard_id)
    WHERE requested_at <= peak_at AND peak_at < ends
    GROUP BY ALL
), levels AS (
    SELECT *, sum(held) OVER (PARTITION BY shard_id, peak_at)::BIGINT AS peak_requests FROM in_flight
)
SELECT shard_id, peak_at::DATE AS load_day, peak_requests, peak_at, tenant_id AS top_tenant_id,
       if(tenant_id IS NULL, 0, held) AS top_requests
FROM levels
QUALIFY row_number() OVER (
    PARTITION BY shard_id, load_day ORDER BY peak_requests DESC, peak_at, top_requests DESC, tenant_id) = 1
