WITH by_minute AS (
    SELECT tenant_id, date_trunc('minute', requested_at) AS window_start,
           count(DISTINCT request_id) - greatest(min(minute_quota), 0) AS excess
    FROM api_requests JOIN tenants USING (tenant_id) WHERE minute_quota IS NOT NULL GROUP BY ALL
), by_day AS (
    SELECT tenant_id, window_start::DATE AS over_day, sum(excess) AS excess
    FROM by_minute WHERE excess > 0 GROUP BY ALL
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, anchor) AS streak
    FROM (SELECT *, over_day - (rank() OVER (PARTITION BY tenant_id ORDER BY over_day))::INT AS anchor FROM by_day)
)
SELECT tenant_id, count(*) AS days_over, max(streak) AS longest_streak, max(over_day) AS last_day_over,
       sum(excess)::BIGINT AS excess_requests
FROM streaks
GROUP BY tenant_id
HAVING count(*) >= 2
