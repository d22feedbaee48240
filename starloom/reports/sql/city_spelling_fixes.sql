-- needs: reconcile_customers, reconcile_geolocation
SELECT customer_state, customer_city, suggested_city,
    levenshtein(customer_city, suggested_city)::INT AS edits, support, customer_rows
FROM (
    SELECT customer_state, customer_city, count(*) AS customer_rows
    FROM reconcile_customers
    GROUP BY ALL
)
JOIN (
    SELECT geolocation_state AS customer_state, geolocation_city AS suggested_city,
        count(*) AS support
    FROM reconcile_geolocation
    GROUP BY ALL
) USING (customer_state)
WHERE customer_state <> 'XX' AND edits <= 2
    AND customer_city NOT IN ('', 'unknown') AND suggested_city NOT IN ('', 'unknown')
QUALIFY edits > 0 AND row_number() OVER (
    PARTITION BY customer_state, customer_city ORDER BY support DESC, edits, suggested_city) = 1
