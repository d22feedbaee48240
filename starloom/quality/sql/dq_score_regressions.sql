-- needs: dq_metrics_summary
SELECT file_name, replace(score, '_pct', '') AS score_name, run_id,
    lag(run_id) OVER series AS previous_run_id, score_pct,
    lag(score_pct) OVER series AS previous_pct,
    (previous_pct - score_pct)::DECIMAL(9, 2) AS drop_points
FROM (UNPIVOT dq_metrics_summary ON COLUMNS('_pct$') INTO NAME score VALUE score_pct)
WINDOW series AS (PARTITION BY file_name, score ORDER BY report_no)
QUALIFY drop_points > 1
