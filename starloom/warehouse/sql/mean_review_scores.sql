-- needs: reconcile_order_reviews
SELECT order_id, avg(review_score)::DECIMAL(28, 9)::DECIMAL(11, 1) AS review_score
FROM reconcile_order_reviews
GROUP BY order_id
