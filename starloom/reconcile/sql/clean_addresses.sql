-- Every staged pair of city and state, with its clean spelling and its region.
-- needs: state_regions
WITH raw(raw_city, raw_state) AS (
    SELECT customer_city, customer_state FROM stg_customers
    UNION SELECT seller_city, seller_state FROM stg_sellers
    UNION SELECT geolocation_city, geolocation_state FROM stg_geolocation
), trimmed AS (
    SELECT *,
        strip_accents(lower(regexp_replace(raw_city, '${padding}', '', 'g'))) AS bare,
        upper(regexp_replace(raw_state, '${padding}', '', 'g')) AS code
    FROM raw
), cleaned AS (
    SELECT raw_city, raw_state,
        coalesce(
            translate(bare, 'øłđ', 'old').replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe'),
            'unknown') AS city,
        CASE WHEN regexp_full_match(code, '[A-Z]{2}') THEN code ELSE 'XX' END AS state
    FROM trimmed
)
SELECT cleaned.*, coalesce(region, 'unknown') AS region
FROM cleaned LEFT JOIN state_regions USING (state)
