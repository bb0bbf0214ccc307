SELECT DISTINCT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
       merchant_id::VARCHAR AS merchant_id, transaction_ts AS fecha_completa, monto, es_fraude
FROM facts
