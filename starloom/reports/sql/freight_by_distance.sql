-- needs: fact_sale_item, sale_candidates, keyed_sellers, zip_centroids
WITH origins AS (
    SELECT natural_key AS seller_natural_key, seller_zip_code_prefix
    FROM keyed_sellers
    QUALIFY row_number() OVER (PARTITION BY natural_key ORDER BY row_no) = 1
), routes AS (
    SELECT freight_value, delivered_date - purchase_date AS days,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
        )) AS km
    FROM sale_candidates
    JOIN origins USING (seller_natural_key)
    LEFT JOIN zip_centroids a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids b ON b.zip_code_prefix = customer_zip_code_prefix
    WHERE natural_key IN (SELECT natural_key FROM fact_sale_item)
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count,
    sum(freight_value)::DECIMAL(20, 2) AS freight, avg(km) AS mean_km,
    avg(days) FILTER (days >= 0) AS mean_delivery_days
FROM routes
GROUP BY ALL
