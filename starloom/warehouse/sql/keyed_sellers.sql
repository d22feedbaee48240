-- needs: reconcile_sellers
SELECT *, regexp_replace(seller_id, '${padding}', '', 'g') AS natural_key FROM reconcile_sellers
