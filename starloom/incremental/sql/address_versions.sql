-- needs: staged_addresses
WITH loads AS (
    SELECT *, arrived_at::DATE AS valid_from
    FROM staged_addresses
    QUALIFY row_number() OVER (PARTITION BY party, natural_key, valid_from ORDER BY row_no DESC) = 1
), moves AS (
    SELECT *
    FROM loads
    QUALIFY [city, state] IS DISTINCT FROM
        lag([city, state]) OVER (PARTITION BY party, natural_key ORDER BY valid_from)
)
SELECT *, row_number() OVER in_order::INT AS version_no, lead(valid_from) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY party, natural_key ORDER BY valid_from)
