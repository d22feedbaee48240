-- needs: reconcile_customers
SELECT *, regexp_replace(customer_unique_id, '${padding}', '', 'g') AS natural_key
FROM reconcile_customers
