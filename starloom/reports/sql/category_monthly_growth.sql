-- needs: described_sales
WITH monthly AS (
    SELECT category_name_en, purchase_month, sum(price)::DECIMAL(20, 2) AS revenue
    FROM described_sales
    GROUP BY ALL
)
SELECT m.*,
    m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.purchase_month), 0) AS month_share,
    m.revenue / nullif(month_ago.revenue, 0) - 1 AS month_growth,
    m.revenue / nullif(year_ago.revenue, 0) - 1 AS year_growth,
    sum(m.revenue) OVER (
        PARTITION BY m.category_name_en, year(m.purchase_month) ORDER BY m.purchase_month
    )::DECIMAL(20, 2) AS year_to_date
FROM monthly m
LEFT JOIN monthly month_ago ON month_ago.category_name_en = m.category_name_en
    AND month_ago.purchase_month = m.purchase_month - INTERVAL 1 MONTH
LEFT JOIN monthly year_ago ON year_ago.category_name_en = m.category_name_en
    AND year_ago.purchase_month = m.purchase_month - INTERVAL 1 YEAR
