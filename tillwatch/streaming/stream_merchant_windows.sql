SELECT merchant_id,
       time_bucket(INTERVAL 15 MINUTES, transaction_ts) - to_minutes(earlier) AS window_start,
       count(*) AS transactions, count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss
FROM sales, range(0, 60, 15) AS offsets (earlier)
WHERE merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY ALL
HAVING frauds >= 2
