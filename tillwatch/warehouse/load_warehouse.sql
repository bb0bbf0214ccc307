WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id::VARCHAR) AS cliente_key
    FROM customers
), merchant_keys AS (
    SELECT merchant_id, row_number() OVER (ORDER BY merchant_id::VARCHAR) AS comercio_key
    FROM merchants
)
SELECT row_number() OVER (ORDER BY facts.transaction_id) AS transaccion_key,
       cliente_key, comercio_key, epoch_us(transaction_ts) AS tiempo_key,
       transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
       merchant_id::VARCHAR AS merchant_id, transaction_ts AS fecha_completa, monto,
       stored_score AS anomaly_score, category AS categoria, es_fraude, tarjeta_simulada_hash
FROM facts JOIN customer_keys USING (customer_id) JOIN merchant_keys USING (merchant_id)
