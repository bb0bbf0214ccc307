WITH uses AS (
    SELECT *, (epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER (
        PARTITION BY customer_id, tarjeta_simulada_hash ORDER BY transaction_ts
    )) / 60e6 AS gap
    FROM bought
    JOIN (SELECT DISTINCT transaction_id, tarjeta_simulada_hash FROM staged) USING (transaction_id)
)
SELECT customer_id, tarjeta_simulada_hash, count(*) AS purchases,
       count(DISTINCT merchant_id) AS merchants, count(*) FILTER (is_fraud) AS frauds,
       min(gap) AS min_gap_minutes, median(gap) AS median_gap_minutes,
       count(*) FILTER (gap <= 10) AS rapid_reuses
FROM uses
GROUP BY ALL
