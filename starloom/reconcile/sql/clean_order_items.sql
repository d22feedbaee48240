SELECT row_no, arrived_at, order_id,
    try_cast(try_cast(regexp_extract(order_item_id, '^${number}$') AS DECIMAL(18, 0)) AS INT)
        AS order_item_id,
    product_id, seller_id,
    try_cast(regexp_extract(shipping_limit_date, '^${time}$') AS TIMESTAMP) AS shipping_limit_date,
    try_cast(regexp_extract(COLUMNS(['price', 'freight_value']), '^${number}$') AS DECIMAL(10, 2))
FROM (
    SELECT row_no, arrived_at,
        regexp_replace(COLUMNS(* EXCLUDE (row_no, arrived_at)), '${padding}', '', 'g')
    FROM stg_order_items
)
