SELECT row_no, arrived_at, order_id, customer_id,
    coalesce(lower(order_status), 'unknown') AS order_status,
    try_cast(regexp_extract(COLUMNS('^order_.*(timestamp|_at|date)$'), '^${time}$') AS TIMESTAMP)
FROM (
    SELECT row_no, arrived_at,
        regexp_replace(COLUMNS(* EXCLUDE (row_no, arrived_at)), '${padding}', '', 'g')
    FROM stg_orders
)
