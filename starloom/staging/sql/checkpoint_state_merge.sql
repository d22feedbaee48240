-- needs: checkpoint_moves
SELECT checkpoint_id,
    last(source_file ORDER BY event_no) AS source_file,
    last(m.status ORDER BY event_no) AS status,
    last(last_row_extracted ORDER BY event_no) AS last_row_extracted,
    last(total_rows ORDER BY event_no) AS total_rows,
    last(error_message ORDER BY event_no) AS error_message,
    count(*) FILTER (starts) AS attempts,
    last(updated_at ORDER BY event_no) FILTER (starts) AS started_at,
    last(updated_at ORDER BY event_no) FILTER (m.status = 'FAILED' AND stands) AS failed_at,
    last(updated_at ORDER BY event_no) FILTER (m.status = 'COMPLETED' AND stands) AS completed_at
FROM (
    SELECT *, status = 'RUNNING' AND previous_status = 'CREATED' AS starts,
        coalesce(event_no > last_reset, true) AS stands
    FROM checkpoint_moves
) m
GROUP BY checkpoint_id
