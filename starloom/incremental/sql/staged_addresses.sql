-- The keyed address rows of customers and sellers, repeats included.
-- needs: clean_customers, clean_sellers
SELECT party, regexp_replace(id, '${padding}', '', 'g') AS natural_key,
    row_no, arrived_at, region, city, state
FROM (
    SELECT 'customer', customer_unique_id, row_no, arrived_at,
        customer_region, customer_city, customer_state
    FROM clean_customers
    UNION ALL
    SELECT 'seller', seller_id, row_no, arrived_at, seller_region, seller_city, seller_state
    FROM clean_sellers
) AS parties(party, id, row_no, arrived_at, region, city, state)
WHERE natural_key <> ''
