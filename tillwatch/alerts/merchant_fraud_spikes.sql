WITH daily AS (
    SELECT merchant_id, sale_date, count(*) AS frauds
    FROM sales
    WHERE is_fraud AND merchant_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.frauds), 0) / 28 AS baseline
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.merchant_id = today.merchant_id
    AND earlier.sale_date BETWEEN today.sale_date - 28 AND today.sale_date - 1
GROUP BY ALL
HAVING today.frauds >= 3 AND today.frauds > 4 * baseline
