SELECT * EXCLUDE (visit_no)
FROM (
    SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
           merchant_name AS nombre_comercio, transaction_ts AS fecha_completa, monto,
           lag(transaction_ts) OVER in_time AS fecha_transaccion_anterior,
           (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER in_time)) / 60e6
               AS minutos_desde_ultima_compra,
           row_number() OVER in_time AS visit_no
    FROM facts
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id::VARCHAR)
)
ORDER BY customer_id, visit_no
LIMIT 100
