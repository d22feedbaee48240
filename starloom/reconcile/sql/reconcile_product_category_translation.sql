SELECT *
FROM (
    SELECT coalesce(lower(regexp_replace(COLUMNS('^product'), '${padding}', '', 'g')), 'unknown'),
        row_no
    FROM stg_product_category_translation
)
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY row_no) = 1
