WITH marked AS (
    SELECT *, coalesce(transaction_ts > INTERVAL 10 MINUTES + lag(transaction_ts) OVER (
        PARTITION BY customer_id ORDER BY transaction_ts
    ), true) AS opens
    FROM bought
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY transaction_ts) AS burst
    FROM marked
)
SELECT customer_id, min(transaction_ts) AS started_at, max(transaction_ts) AS ended_at,
       count(*) AS purchases, count(DISTINCT merchant_id) AS merchants,
       coalesce(sum(monto), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 3
