SELECT merchant_id, count(*) AS transactions, count(*) FILTER (is_fraud) AS frauds,
       sum(base_rate) AS expected_frauds,
       frauds / nullif(expected_frauds, 0) AS risk_ratio,
       risk_ratio * if(frauds = 0, 0, (1 - 1 / (9 * frauds) - 1.96 / (3 * sqrt(frauds))) ** 3)
           AS risk_ratio_low,
       coalesce(risk_ratio_low > 1, false) AS is_excessive
FROM (
    SELECT *, avg(fraud_indicator) OVER (PARTITION BY hour(transaction_ts), category) AS base_rate
    FROM sales
    WHERE merchant_id IS NOT NULL AND transaction_ts IS NOT NULL AND fraud_indicator IN (0, 1)
)
GROUP BY merchant_id
