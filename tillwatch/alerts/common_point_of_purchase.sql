SELECT merchant_id, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (
           transaction_ts >= struck - INTERVAL 30 DAYS AND transaction_ts < struck
       ) AS later_victims,
       later_victims / count(DISTINCT customer_id) AS victim_share
FROM (
    SELECT *, min(transaction_ts) FILTER (is_fraud) OVER (PARTITION BY customer_id) AS struck
    FROM bought
)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING later_victims >= 3
