-- needs: staged_values
WITH rules(table_name, check_name, column_name, lowest, highest) AS (VALUES
    ('stg_order_items', 'null_required', 'order_id', NULL, NULL),
    ('stg_order_items', 'empty_required', 'order_id', NULL, NULL),
    ('stg_order_items', 'null_required', 'price', NULL, NULL),
    ('stg_order_items', 'empty_required', 'price', NULL, NULL),
    ('stg_order_items', 'range_violations', 'price', 0, NULL),
    ('stg_order_payments', 'null_required', 'payment_type', NULL, NULL),
    ('stg_order_payments', 'empty_required', 'payment_type', NULL, NULL),
    ('stg_order_payments', 'domain_violations', 'payment_type', NULL, NULL),
    ('stg_order_payments', 'range_violations', 'payment_installments', 0, 100),
    ('stg_order_reviews', 'null_required', 'review_id', NULL, NULL),
    ('stg_order_reviews', 'empty_required', 'review_id', NULL, NULL),
    ('stg_order_reviews', 'range_violations', 'review_score', 1, 5)
)
SELECT table_name, check_name, column_name,
    count(*) FILTER (CASE check_name
        WHEN 'null_required' THEN raw IS NULL
        WHEN 'empty_required' THEN trimmed = ''
        WHEN 'domain_violations' THEN raw NOT IN ('credit_card', 'debit_card', 'voucher', 'boleto')
        ELSE amount < lowest OR amount > highest
    END) AS violations,
    count(*) AS checked_rows
FROM rules
JOIN (
    SELECT *, try_cast(regexp_extract(trimmed, '^${number}$') AS DOUBLE) AS amount
    FROM staged_values
) USING (table_name, column_name)
GROUP BY ALL
UNION ALL SELECT 'stg_order_items', unnest(['null_required', 'empty_required']), 'discount', -1,
    count(*) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'duplicate_business_keys', '*',
    count(*) - count(DISTINCT [order_id, order_item_id]), count(*) FROM stg_order_items
UNION ALL SELECT 'stg_order_reviews', 'duplicate_business_keys', '*',
    count(*) - count(DISTINCT [review_id]), count(*) FROM stg_order_reviews
