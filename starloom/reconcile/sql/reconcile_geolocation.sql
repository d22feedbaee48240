-- needs: clean_addresses
SELECT DISTINCT geolocation_zip_code_prefix,
    try_cast(
        regexp_extract(regexp_replace(COLUMNS('_(lat|lng)$'), '${padding}', '', 'g'), '^${number}$')
        AS DECIMAL(12, 8)),
    city AS geolocation_city, state AS geolocation_state
FROM stg_geolocation s
JOIN clean_addresses ON s.geolocation_city IS NOT DISTINCT FROM raw_city
    AND s.geolocation_state IS NOT DISTINCT FROM raw_state
