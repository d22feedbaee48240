-- needs: translated_products
WITH loads AS (
    SELECT *, 1 + (arrived_at >= '2024-01-01')::INT + (arrived_at >= '2024-07-01')::INT AS load_no,
        (category_name_en, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
            AS content
    FROM translated_products
    QUALIFY row_number() OVER (PARTITION BY natural_key, load_no ORDER BY row_no DESC) = 1
), writes AS (
    SELECT *
    FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY natural_key ORDER BY load_no)
)
SELECT * EXCLUDE (row_no, arrived_at, load_no, content),
    min(load_no) OVER product AS inserted_load, load_no AS changed_load,
    (count(*) OVER product - 1)::INT AS update_count
FROM writes
WINDOW product AS (PARTITION BY natural_key)
QUALIFY load_no = max(load_no) OVER product
