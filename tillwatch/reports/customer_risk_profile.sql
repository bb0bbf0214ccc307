SELECT customer_id, customer_id IN (FROM suspects) AS is_suspicious,
       count(transaction_id) AS transactions, count(DISTINCT merchant_id) AS merchants,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts,
       coalesce(sum(monto), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss,
       avg(anomaly_score) FILTER (anomaly_score BETWEEN 0 AND 1) AS mean_score
FROM customers LEFT JOIN sales USING (customer_id)
GROUP BY customer_id
