SELECT age_band, is_suspicious, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (is_fraud) AS victims,
       count(transaction_id) AS transactions, count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss,
       frauds / nullif(transactions, 0) AS fraud_rate
FROM (
    SELECT customer_id, customer_id IN (FROM suspects) AS is_suspicious,
           CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
                WHEN age BETWEEN 45 AND 64 THEN '45-64' WHEN age BETWEEN 65 AND 120 THEN '65-120'
                ELSE 'unknown' END AS age_band
    FROM customers
)
LEFT JOIN sales USING (customer_id)
GROUP BY age_band, is_suspicious
