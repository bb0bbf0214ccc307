WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id::VARCHAR) AS cliente_key
    FROM customers
), merchant_keys AS (
    SELECT merchant_id, row_number() OVER (ORDER BY merchant_id::VARCHAR) AS comercio_key
    FROM merchants
)
SELECT row_number() OVER (ORDER BY facts.transaction_id) AS transaccion_key,
       transaction_id::VARCHAR AS transaction_id, cliente_key, comercio_key,
       epoch_us(transaction_ts) AS tiempo_key, monto, stored_score AS anomaly_score,
       category AS categoria, es_fraude, tarjeta_simulada_hash, merchant_name AS nombre_comercio,
       merchant_location AS ubicacion, transaction_ts AS fecha_completa
FROM facts JOIN customer_keys USING (customer_id) JOIN merchant_keys USING (merchant_id)
