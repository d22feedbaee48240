-- needs: staged_cells
SELECT file_no, record_no, cells[1] AS order_id, cells[2] AS order_item_id, cells[3] AS product_id,
    cells[4] AS seller_id, cells[5] AS shipping_limit_date, cells[6] AS price,
    cells[7] AS freight_value
FROM staged_cells
WHERE source_name = 'order_items'
