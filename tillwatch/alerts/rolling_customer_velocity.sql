SELECT transaction_id, customer_id, transaction_ts, count(*) OVER last_hour AS purchases_1h,
       count(DISTINCT merchant_id) OVER last_hour AS merchants_1h,
       count(*) OVER last_day AS purchases_24h,
       coalesce(sum(monto) OVER last_day, 0)::DECIMAL(22, 2) AS amount_24h
FROM bought
WINDOW last_hour AS (
    PARTITION BY customer_id ORDER BY epoch_us(transaction_ts) RANGE 3599999999 PRECEDING
), last_day AS (
    PARTITION BY customer_id ORDER BY epoch_us(transaction_ts) RANGE 86399999999 PRECEDING
)
