-- needs: reconcile_order_items
SELECT *
FROM reconcile_order_items
WHERE order_id <> '' AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_no) = 1
