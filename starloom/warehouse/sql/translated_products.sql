-- Every staged catalogue entry that has a key, in the shape of the product dimension.
-- needs: clean_products, reconcile_product_category_translation
SELECT p.row_no, arrived_at, md5(product_id) AS surrogate_key, product_id AS natural_key,
    coalesce(nullif(product_category_name_english, ''), 'unknown') AS category_name_en,
    round(COLUMNS('(_g|_cm)$'))::INT
FROM clean_products p
LEFT JOIN reconcile_product_category_translation USING (product_category_name)
WHERE product_id <> ''
