SELECT source_file, checkpoint_id, status, total_rows,
    CASE status
        WHEN 'COMPLETED' THEN 'skip' WHEN 'FAILED' THEN 'restart'
        WHEN 'RUNNING' THEN 'resume' WHEN 'CREATED' THEN 'start' ELSE 'error'
    END AS next_action,
    CASE
        WHEN next_action IN ('start', 'resume') THEN last_row_extracted
        WHEN next_action = 'restart' THEN 0
    END AS start_row,
    CASE WHEN start_row IS NOT NULL THEN ceil(greatest(total_rows - start_row, 0) / 5000)::BIGINT
    END AS batches_left
FROM checkpoint_log
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY created_at DESC, event_no DESC) = 1
