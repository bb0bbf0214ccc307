SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
       merchant_id::VARCHAR AS merchant_id, transaction_ts AS fecha_completa, monto, es_fraude,
       CASE WHEN transaction_ts < '2024-03-01' THEN 1 ELSE 2 END AS load_no
FROM facts
