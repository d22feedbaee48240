-- needs: dim_customer, dim_date, dim_payment, dim_product, dim_seller
WITH members(table_name, member) AS (
    SELECT 'dim_customer', to_json(d) FROM dim_customer d
    UNION ALL SELECT 'dim_date', to_json(d) FROM dim_date d
    UNION ALL SELECT 'dim_payment', to_json(d) FROM dim_payment d
    UNION ALL SELECT 'dim_product', to_json(d) FROM dim_product d
    UNION ALL SELECT 'dim_seller', to_json(d) FROM dim_seller d
)
SELECT table_name, array_to_string(json_keys(member), ',') AS header_line, count(*) AS row_count,
    sum(len([1 FOR field IN (member ->> '$.*') IF coalesce(field, '') = '']))::BIGINT
        AS empty_fields
FROM members
GROUP BY ALL
