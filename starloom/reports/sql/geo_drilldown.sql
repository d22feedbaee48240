-- needs: described_sales
SELECT party,
    CASE grouping(region, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total'
    END AS grain,
    region, state, city, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT member) AS member_count,
    sum(price)::DECIMAL(20, 2) AS revenue, sum(freight_value)::DECIMAL(20, 2) AS freight
FROM (
    SELECT 'customer' AS party, customer_region AS region, customer_state AS state,
        customer_city AS city, customer_natural_key AS member, order_id, price, freight_value
    FROM described_sales
    UNION ALL
    SELECT 'seller', seller_region, seller_state, seller_city, seller_natural_key,
        order_id, price, freight_value
    FROM described_sales
)
GROUP BY party, ROLLUP (region, state, city)
