WITH daily AS (
    SELECT shard_id, requested_at::DATE - (SELECT min(requested_at)::DATE FROM api_requests) AS day_no,
           count(DISTINCT request_id) AS made
    FROM api_requests GROUP BY ALL
), calendar AS (
    SELECT shard_id, unnest(range((SELECT max(day_no) + 1 FROM daily))) AS day_no
    FROM (SELECT DISTINCT shard_id FROM daily)
), fitted AS (
    SELECT shard_id, avg(coalesce(made, 0)) AS mean, max(day_no) + 7 - avg(day_no) AS ahead,
           CASE WHEN count(*) > 1 THEN regr_slope(coalesce(made, 0), day_no) ELSE 0 END AS slope
    FROM calendar LEFT JOIN daily USING (shard_id, day_no) GROUP BY shard_id
)
SELECT shard_id, round(mean, 6) AS mean_requests, round(slope, 6) AS daily_growth,
       round(greatest(mean + slope * ahead, 0), 6) AS forecast_requests
FROM fitted
