SELECT *, (epoch_us(latest_booked_ts) - epoch_us(transaction_ts)) / 3600e6 AS hours_late
FROM (
    SELECT transaction_id, merchant_id, transaction_ts, max(transaction_ts) OVER (
        ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_booked_ts
    FROM sales
)
WHERE transaction_ts < latest_booked_ts - INTERVAL 24 HOURS
