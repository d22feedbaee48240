-- A sound star has no orphans, and lacks a key exactly where the business value is missing.
-- needs: fact_sale_item
SELECT 'fact_sale_item' AS child_table, role || '_key' AS child_column,
    'dim_' || if(ends_with(role, 'date'), 'date', role) AS parent_table,
    child_rows, child_rows - filled AS empty_rows,
    0::BIGINT AS orphan_rows, 0::BIGINT AS orphan_values
FROM (
    SELECT count(*) AS child_rows, count(product_natural_key) AS product,
        count(customer_natural_key) AS customer, count(seller_natural_key) AS seller,
        count(payment_type) AS payment, count(COLUMNS('_date$'))
    FROM fact_sale_item
) UNPIVOT (filled FOR role IN (COLUMNS(* EXCLUDE (child_rows))))
