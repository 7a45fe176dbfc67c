WITH used AS (
    SELECT 'requests' AS measure_name, count(DISTINCT request_id) AS x
    FROM api_requests WHERE tenant_id IS NOT NULL GROUP BY tenant_id
    UNION ALL
    SELECT 'rows', count(*) FROM tenant_rows GROUP BY tenant_id
), tails AS (
    SELECT *, count(*) OVER tail AS tail_tenants,
           1 + tail_tenants / sum(ln(x / (x_min - 0.5::DOUBLE))) OVER tail AS alpha,
           count(*) OVER (tail ORDER BY x DESC) AS at_least
    FROM used JOIN (SELECT 1::BIGINT << range AS x_min FROM range(62)) ON x >= x_min
    WINDOW tail AS (PARTITION BY measure_name, x_min)
)
SELECT measure_name, x_min, tail_tenants, min(alpha) AS alpha,
       max(abs(at_least / tail_tenants - pow((x - 0.5::DOUBLE) / (x_min - 0.5::DOUBLE), 1 - alpha))) AS misfit
FROM tails
WHERE tail_tenants >= 10
GROUP BY ALL
