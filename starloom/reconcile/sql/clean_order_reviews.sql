SELECT *, coalesce(review_score BETWEEN 1 AND 5, false) AS review_score_valid_flag
FROM (
    SELECT row_no, arrived_at, review_id, order_id,
        try_cast(try_cast(regexp_extract(review_score, '^${number}$') AS DECIMAL(18, 0)) AS INT)
            AS review_score,
        coalesce(COLUMNS('^review_comment'), ''),
        try_cast(regexp_extract(COLUMNS('(date|timestamp)$'), '^${time}$') AS TIMESTAMP)
    FROM (
        SELECT row_no, arrived_at,
            regexp_replace(COLUMNS(* EXCLUDE (row_no, arrived_at)), '${padding}', '', 'g')
        FROM stg_order_reviews
    )
)
