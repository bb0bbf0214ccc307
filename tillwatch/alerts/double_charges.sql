SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, customer_id,
       merchant_id, monto,
       (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER alike)) / 1e6 AS gap_seconds
FROM bought
WHERE merchant_id IS NOT NULL AND monto > 0
WINDOW alike AS (
    PARTITION BY customer_id, merchant_id, monto ORDER BY transaction_ts, transaction_id
)
QUALIFY gap_seconds <= 120
