WITH marked AS (
    SELECT *, coalesce(transaction_ts > INTERVAL 30 MINUTES + lag(transaction_ts) OVER (
        PARTITION BY customer_id ORDER BY transaction_ts
    ), true) AS opens
    FROM bought
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY transaction_ts) AS visit
    FROM marked
)
SELECT customer_id, min(transaction_ts) AS started_at, max(transaction_ts) AS ended_at,
       count(*) AS purchases
FROM numbered
GROUP BY customer_id, visit
