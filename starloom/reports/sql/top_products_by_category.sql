-- needs: described_sales
SELECT category_name_en, purchase_year,
    row_number() OVER (shelf ORDER BY sum(price) DESC, product_natural_key)::INT AS product_rank,
    product_natural_key, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS item_count,
    count(DISTINCT seller_natural_key) AS seller_count,
    sum(price) / nullif(sum(sum(price)) OVER shelf, 0) AS category_share
FROM described_sales
GROUP BY category_name_en, purchase_year, product_natural_key
WINDOW shelf AS (PARTITION BY category_name_en, purchase_year)
QUALIFY product_rank <= 10
