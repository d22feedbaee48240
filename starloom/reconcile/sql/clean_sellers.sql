-- needs: clean_addresses
SELECT row_no, arrived_at, seller_id, seller_zip_code_prefix,
    city AS seller_city, state AS seller_state, region AS seller_region,
    state <> 'XX' AS state_valid_flag
FROM stg_sellers s
JOIN clean_addresses ON s.seller_city IS NOT DISTINCT FROM raw_city
    AND s.seller_state IS NOT DISTINCT FROM raw_state
