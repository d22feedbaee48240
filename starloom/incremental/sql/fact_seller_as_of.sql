-- needs: fact_sale_item, address_versions
WITH versions AS (SELECT * FROM address_versions WHERE party = 'seller')
SELECT f.natural_key, seller_natural_key, purchase_date, v.version_no,
    v.city AS seller_city, v.state AS seller_state,
    purchase_date < v.valid_from AS before_first_version,
    latest.state <> v.state AS state_changed_since
FROM fact_sale_item f
JOIN versions v ON v.natural_key = seller_natural_key
JOIN versions latest ON latest.natural_key = seller_natural_key AND latest.valid_to IS NULL
WHERE (v.valid_from <= purchase_date OR v.version_no = 1)
    AND (v.valid_to IS NULL OR purchase_date < v.valid_to)
