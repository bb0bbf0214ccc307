SELECT transaction_id, customer_id, merchant_id, transaction_ts
FROM bought
WHERE merchant_id IS NOT NULL
QUALIFY count(DISTINCT merchant_id) OVER (
    PARTITION BY customer_id ORDER BY transaction_ts RANGE INTERVAL 5 MINUTES PRECEDING
) > 1
