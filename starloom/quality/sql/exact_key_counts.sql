-- needs: staged_values
SELECT column_name, trimmed AS key_value, count(*) AS key_rows,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows
FROM staged_values
WHERE trimmed <> '' AND (
    table_name = 'stg_order_items' AND column_name IN ('seller_id', 'product_id')
    OR column_name IN ('customer_unique_id', 'geolocation_zip_code_prefix'))
GROUP BY column_name, trimmed
