SELECT merchant_id, sale_date,
       count(*) FILTER (is_fraud) AS frauds_before,
       count(*) FILTER (coalesce(verdict, fraud_indicator) = 1) AS frauds_after,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS loss_before,
       coalesce(sum(monto) FILTER (coalesce(verdict, fraud_indicator) = 1), 0)::DECIMAL(22, 2)
           AS loss_after
FROM sales LEFT JOIN verdicts USING (transaction_id)
WHERE merchant_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
HAVING frauds_before <> frauds_after OR loss_before <> loss_after
