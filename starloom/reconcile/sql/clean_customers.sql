-- needs: clean_addresses
SELECT row_no, arrived_at, customer_id, customer_unique_id, customer_zip_code_prefix,
    city AS customer_city, state AS customer_state, region AS customer_region,
    state <> 'XX' AS state_valid_flag
FROM stg_customers s
JOIN clean_addresses ON s.customer_city IS NOT DISTINCT FROM raw_city
    AND s.customer_state IS NOT DISTINCT FROM raw_state
