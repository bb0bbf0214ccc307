SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
       customer_name AS nombre, age AS edad, merchant_id::VARCHAR AS merchant_id,
       merchant_name AS nombre_comercio, merchant_location AS ubicacion,
       transaction_ts AS fecha_completa, hour(transaction_ts)::INTEGER AS hora,
       isodow(transaction_ts)::INTEGER AS dia_semana,
       isodow(transaction_ts) >= 6 AS es_fin_de_semana, monto, category AS categoria, es_fraude
FROM facts
