-- needs: staged_addresses
WITH loads AS (
    SELECT *,
        CASE
            WHEN arrived_at < '2024-01-01' THEN DATE '2024-01-01'
            WHEN arrived_at < '2024-07-01' THEN DATE '2024-07-01'
            ELSE DATE '2025-03-01'
        END AS valid_from
    FROM staged_addresses
    WHERE party = 'seller'
    QUALIFY row_number() OVER (PARTITION BY natural_key, valid_from ORDER BY row_no DESC) = 1
), moves AS (
    SELECT *
    FROM loads
    QUALIFY [city, state] IS DISTINCT FROM
        lag([city, state]) OVER (PARTITION BY natural_key ORDER BY valid_from)
)
SELECT md5(natural_key)
        || if(valid_from = min(valid_from) OVER (PARTITION BY natural_key), '', '-' || valid_from)
        AS surrogate_key,
    natural_key,
    region AS seller_region, city AS seller_city, state AS seller_state, valid_from,
    lead(valid_from) OVER (PARTITION BY natural_key ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
