-- needs: keyed_sellers
SELECT md5(natural_key) AS surrogate_key, natural_key,
    seller_region, seller_city, seller_state,
    DATE '2025-03-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM keyed_sellers
WHERE natural_key <> ''
QUALIFY row_number() OVER (PARTITION BY natural_key ORDER BY row_no) = 1
