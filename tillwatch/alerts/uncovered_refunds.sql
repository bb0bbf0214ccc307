WITH balances AS (
    SELECT *, sum(monto) OVER (
        PARTITION BY customer_id, merchant_id ORDER BY transaction_ts, transaction_id
    ) - monto AS net_before
    FROM bought
    WHERE merchant_id IS NOT NULL AND monto IS NOT NULL
), credits AS (
    SELECT *, net_before - min(net_before) OVER (
        PARTITION BY customer_id, merchant_id ORDER BY transaction_ts, transaction_id
    ) AS credit
    FROM balances
)
SELECT transaction_id, customer_id, merchant_id, transaction_ts, -monto AS refund,
       credit::DECIMAL(22, 2) AS paid_before, (-monto - credit)::DECIMAL(12, 2) AS uncovered
FROM credits
WHERE -monto > credit
