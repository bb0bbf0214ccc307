WITH victims AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS victims
    FROM (SELECT DISTINCT customer_id, merchant_id FROM sales WHERE is_fraud)
    WHERE customer_id IS NOT NULL
)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, a.victims AS victims_a,
       b.victims AS victims_b, count(*) AS shared_victims,
       count(*) / (a.victims + b.victims - count(*)) AS overlap
FROM victims AS a JOIN victims AS b ON a.customer_id = b.customer_id
WHERE a.merchant_id < b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.victims, b.victims
HAVING count(*) >= 3
