-- needs: clean_order_items
SELECT arrived_at::DATE AS arrival_date, count(*) AS row_count,
    count(*) - count(DISTINCT row_no) AS replayed_rows,
    count(*) FILTER (keyless) AS missing_keys, count(*) FILTER (unpriced) AS missing_amounts,
    count(*) FILTER (negative) AS negative_amounts,
    count(*) FILTER (keyless OR unpriced OR negative) AS bad_rows,
    if(missing_keys > 0 OR replayed_rows > 0, 'WARNING', 'OK') AS status
FROM (
    SELECT *,
        coalesce(order_id, '') = '' OR coalesce(product_id, '') = ''
            OR coalesce(seller_id, '') = '' OR order_item_id IS NULL AS keyless,
        price IS NULL OR freight_value IS NULL AS unpriced,
        price < 0 OR freight_value < 0 AS negative
    FROM clean_order_items
)
GROUP BY arrival_date
