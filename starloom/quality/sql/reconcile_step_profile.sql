-- needs: clean_addresses, reconcile_customers, reconcile_sellers, reconcile_geolocation
WITH staged(job_name, staged_city, staged_state, output_rows) AS (
    SELECT 'customers', customer_city, customer_state, (SELECT count(*) FROM reconcile_customers)
    FROM stg_customers
    UNION ALL SELECT 'sellers', seller_city, seller_state, (SELECT count(*) FROM reconcile_sellers)
    FROM stg_sellers
    UNION ALL SELECT 'geolocation', geolocation_city, geolocation_state,
        (SELECT count(*) FROM reconcile_geolocation)
    FROM stg_geolocation
)
SELECT job_name, count(*) AS input_rows,
    count(*) - count(raw_city) AS null_cities, count(*) - count(raw_state) AS null_states,
    count(*) FILTER (upper(regexp_replace(raw_state, '${padding}', '', 'g')) <> state)
        AS invalid_states,
    count(*) FILTER (state = 'XX') AS xx_states,
    count(*) FILTER (region = 'unknown') AS unknown_regions,
    count(*) - output_rows AS duplicates_removed, output_rows
FROM staged
JOIN clean_addresses
    ON staged_city IS NOT DISTINCT FROM raw_city AND staged_state IS NOT DISTINCT FROM raw_state
GROUP BY job_name, output_rows
