SELECT *, rank() OVER (ORDER BY fraud_loss DESC) AS loss_rank
FROM (
    SELECT merchant_id, count(*) AS frauds, coalesce(sum(monto), 0)::DECIMAL(22, 2) AS fraud_loss
    FROM sales JOIN verdicts USING (transaction_id)
    WHERE verdict = 1 AND merchant_id IS NOT NULL
    GROUP BY ALL
)
