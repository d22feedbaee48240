WITH entries AS (
    SELECT DISTINCT *, coalesce(updated_at, created_at) AS moment FROM checkpoint_log
), paused AS (
    SELECT *,
        moment > lag(moment) OVER (PARTITION BY checkpoint_id ORDER BY moment) + INTERVAL 300 SECOND
            AS after_pause
    FROM entries
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY checkpoint_id ORDER BY moment)
            AS session_no
    FROM paused
)
SELECT checkpoint_id, min(moment) AS session_start, max(moment) AS session_end,
    count(*) AS entry_count,
    max(last_row_extracted)::BIGINT - min(last_row_extracted) AS rows_advanced,
    arg_max(status, event_no) AS last_status, last_status IN ('CREATED', 'RUNNING') AS stalled
FROM numbered
GROUP BY checkpoint_id, session_no
