-- Every text cell of the nine staging tables, raw and trimmed.
WITH staged(table_name, cells) AS (
    SELECT 'stg_customers', to_json(t) FROM stg_customers t
    UNION ALL SELECT 'stg_sellers', to_json(t) FROM stg_sellers t
    UNION ALL SELECT 'stg_orders', to_json(t) FROM stg_orders t
    UNION ALL SELECT 'stg_order_items', to_json(t) FROM stg_order_items t
    UNION ALL SELECT 'stg_order_payments', to_json(t) FROM stg_order_payments t
    UNION ALL SELECT 'stg_order_reviews', to_json(t) FROM stg_order_reviews t
    UNION ALL SELECT 'stg_products', to_json(t) FROM stg_products t
    UNION ALL SELECT 'stg_product_category_translation', to_json(t)
        FROM stg_product_category_translation t
    UNION ALL SELECT 'stg_geolocation', to_json(t) FROM stg_geolocation t
)
SELECT table_name, column_name, cells ->> column_name AS raw,
    regexp_replace(raw, '${padding}', '', 'g') AS trimmed
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM staged)
WHERE column_name NOT IN ('row_no', 'arrived_at')
