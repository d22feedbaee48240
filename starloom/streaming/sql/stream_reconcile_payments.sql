-- needs: reconcile_order_payments
SELECT * EXCLUDE (row_no) FROM reconcile_order_payments
