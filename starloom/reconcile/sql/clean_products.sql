SELECT row_no, arrived_at, product_id,
    coalesce(lower(product_category_name), 'unknown') AS product_category_name,
    try_cast(
        try_cast(regexp_extract(COLUMNS('(length|qty)$'), '^${number}$') AS DECIMAL(18, 0)) AS INT),
    try_cast(regexp_extract(COLUMNS('(_g|_cm)$'), '^${number}$') AS DECIMAL(10, 2))
FROM (
    SELECT row_no, arrived_at,
        regexp_replace(COLUMNS(* EXCLUDE (row_no, arrived_at)), '${padding}', '', 'g')
    FROM (
        SELECT * RENAME (product_description_lenght AS product_description_length)
        FROM stg_products
    )
)
