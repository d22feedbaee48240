-- needs: reconcile_order_payments, fact_order
SELECT *, paid / nullif(sum(paid) OVER (PARTITION BY purchase_month), 0) AS month_share
FROM (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, p.payment_type,
        if(p.payment_installments > 0, p.payment_installments, 0) AS payment_installments,
        count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
        sum(coalesce(p.payment_value, 0))::DECIMAL(20, 2) AS paid
    FROM reconcile_order_payments p JOIN fact_order USING (order_id)
    GROUP BY ALL
)
