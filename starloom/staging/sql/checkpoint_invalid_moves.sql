-- needs: checkpoint_moves
SELECT event_no, checkpoint_id, previous_status, status, previous_rows, last_row_extracted,
    CASE
        WHEN status NOT IN ('CREATED', 'RUNNING', 'FAILED', 'COMPLETED') THEN 'unknown_status'
        WHEN (
            status = 'CREATED' AND previous_status IS DISTINCT FROM 'CREATED'
            OR previous_status = 'CREATED' AND status IN ('RUNNING', 'FAILED')
            OR previous_status = 'RUNNING' AND status IN ('RUNNING', 'COMPLETED', 'FAILED')
        ) IS NOT TRUE THEN 'illegal_move'
        WHEN previous_status = 'RUNNING' AND status = 'RUNNING'
            AND last_row_extracted < previous_rows THEN 'progress_backwards'
        WHEN status = 'CREATED' AND last_row_extracted <> 0 THEN 'progress_not_reset'
    END AS reason
FROM checkpoint_moves
WHERE reason IS NOT NULL
