-- needs: staged_cells
SELECT file_no, record_no, cells[1] AS review_id, cells[2] AS order_id, cells[3] AS review_score,
    cells[4] AS review_comment_title, cells[5] AS review_comment_message,
    cells[6] AS review_creation_date, cells[7] AS review_answer_timestamp
FROM staged_cells
WHERE source_name = 'order_reviews'
