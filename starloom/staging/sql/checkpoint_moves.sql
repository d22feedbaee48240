SELECT *, lag(status) OVER in_order AS previous_status,
    lag(last_row_extracted) OVER in_order AS previous_rows,
    max(event_no) FILTER (status = 'CREATED') OVER (PARTITION BY checkpoint_id) AS last_reset
FROM (SELECT DISTINCT * FROM checkpoint_log)
WINDOW in_order AS (PARTITION BY checkpoint_id ORDER BY event_no)
