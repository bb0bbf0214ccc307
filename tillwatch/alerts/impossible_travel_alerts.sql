SELECT transaction_id, customer_id, transaction_ts, town,
       lag(transaction_id) OVER in_time AS previous_transaction_id,
       lag(town) OVER in_time AS previous_town,
       (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER in_time)) / 60e6
           AS gap_minutes
FROM bought
JOIN (SELECT merchant_id, lower(trim(merchant_location, ' ')) AS town FROM merchants)
    USING (merchant_id)
WHERE town <> ''
WINDOW in_time AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)
QUALIFY previous_town <> town AND gap_minutes <= 10
