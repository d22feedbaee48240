SELECT row_no, arrived_at, order_id,
    try_cast(try_cast(regexp_extract(payment_sequential, '^${number}$') AS DECIMAL(18, 0)) AS INT)
        AS payment_sequential,
    CASE
        WHEN lower(payment_type) = 'boleto' THEN 'ticket'
        WHEN lower(payment_type) IN ('credit_card', 'debit_card', 'voucher', 'ticket')
            THEN lower(payment_type)
        ELSE 'not_defined'
    END AS payment_type,
    try_cast(try_cast(regexp_extract(payment_installments, '^${number}$') AS DECIMAL(18, 0)) AS INT)
        AS payment_installments,
    try_cast(regexp_extract(payment_value, '^${number}$') AS DECIMAL(10, 2)) AS payment_value
FROM (
    SELECT row_no, arrived_at,
        regexp_replace(COLUMNS(* EXCLUDE (row_no, arrived_at)), '${padding}', '', 'g')
    FROM stg_order_payments
)
