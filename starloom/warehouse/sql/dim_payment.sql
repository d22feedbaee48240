-- needs: reconcile_order_payments
SELECT md5(payment_type || '|' || payment_installments) AS surrogate_key, *
FROM (
    SELECT DISTINCT payment_type,
        if(payment_installments > 0, payment_installments, 0) AS payment_installments
    FROM reconcile_order_payments
)
