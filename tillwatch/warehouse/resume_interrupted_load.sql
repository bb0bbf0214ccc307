SELECT transaction_ts::DATE AS sale_date, count(*) AS facts,
       count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants,
       sum(monto)::DECIMAL(22, 2) AS total_amount, count(*) FILTER (es_fraude = 1) AS frauds
FROM facts
GROUP BY ALL
