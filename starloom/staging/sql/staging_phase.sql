-- needs: delivery_statuses, staged_cells
SELECT file_no, d.source_name, file_name, status, count(record_no) AS rows_staged,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(list_sum([length(cell) FOR cell IN cells])), 0)::BIGINT AS text_chars
FROM delivery_statuses d LEFT JOIN staged_cells USING (file_no)
GROUP BY ALL
