-- needs: clean_order_reviews
WITH reviews AS (
    SELECT * EXCLUDE (row_no, arrived_at), min(arrived_at) AS first_arrival
    FROM clean_order_reviews
    WHERE review_score_valid_flag AND review_answer_timestamp IS NOT NULL
    GROUP BY ALL
), windowed AS (
    SELECT review_answer_timestamp::DATE - unnest(range(7))::INT AS window_start, review_score,
        first_arrival > review_answer_timestamp + INTERVAL 7 DAY AS late
    FROM reviews
)
SELECT window_start, count(*) FILTER (NOT late) AS review_count,
    count(*) FILTER (NOT late AND review_score <= 2) AS low_reviews,
    avg(review_score) FILTER (NOT late) AS mean_score, count(*) FILTER (late) AS late_reviews
FROM windowed
GROUP BY window_start
