SELECT outcome, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(monto), 0)::DECIMAL(22, 2) AS total_amount,
       coalesce(sum(monto) FILTER (es_fraude = 1), 0)::DECIMAL(22, 2) AS fraud_amount
FROM (
    SELECT staged.*, CASE
        WHEN transaction_ts IS NULL THEN 'no_time'
        WHEN customers.customer_id IS NULL THEN 'unknown_customer'
        WHEN merchants.merchant_id IS NULL THEN 'unknown_merchant'
        WHEN monto IS NULL THEN 'bad_amount'
        WHEN row_number() OVER (PARTITION BY transaction_id) > 1 THEN 'repeat'
        ELSE 'loaded'
    END AS outcome
    FROM staged
    LEFT JOIN customers ON customers.customer_id = staged.customer_id
    LEFT JOIN merchants ON merchants.merchant_id = staged.merchant_id
)
GROUP BY ALL
