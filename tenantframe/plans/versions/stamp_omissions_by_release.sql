SELECT coalesce(app_release, 'unknown') AS app_release, count(*) AS updates,
       count(*) FILTER (omitted) AS omissions, omissions / updates AS omission_share,
       count(DISTINCT row_id) FILTER (omitted) AS rows_affected
FROM (
    SELECT DISTINCT *, new_stamp IS NULL OR new_stamp = read_stamp AS omitted
    FROM row_writes WHERE write_kind = 'update'
)
GROUP BY 1
