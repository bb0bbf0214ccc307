WITH stored AS (
    SELECT sale.*, merchant_name AS nombre_comercio, merchant_location AS ubicacion
    FROM run_etl AS sale JOIN merchants ON merchants.merchant_id::VARCHAR = sale.merchant_id
), velocity AS (
    SELECT transaction_id, customer_id, nombre_comercio, fecha_completa, monto,
           lag(fecha_completa) OVER in_time AS fecha_transaccion_anterior,
           (epoch_us(fecha_completa) - epoch_us(fecha_transaccion_anterior)) / 60e6
               AS minutos_desde_ultima_compra
    FROM stored
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY fecha_completa, transaction_id)
    ORDER BY customer_id, fecha_completa, transaction_id, fecha_transaccion_anterior NULLS FIRST
    LIMIT 100
), worst AS (
    SELECT nombre_comercio, ubicacion,
           (sum(monto) FILTER (es_fraude = 1))::DECIMAL(22, 2) AS total_perdido_fraude,
           count(*) AS transacciones_totales,
           rank() OVER (ORDER BY total_perdido_fraude DESC) AS ranking_riesgo
    FROM stored
    GROUP BY nombre_comercio, ubicacion
    HAVING bool_or(es_fraude = 1)
    ORDER BY ranking_riesgo, nombre_comercio NULLS LAST, ubicacion NULLS LAST
    LIMIT 5
), rates AS (
    SELECT categoria, count(*) AS transacciones_totales,
           count(*) FILTER (es_fraude = 1) AS fraudes_detectados,
           (((20000 * fraudes_detectados + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(5, 2)
               AS porcentaje_efectivo_fraude
    FROM stored
    GROUP BY categoria
)
SELECT 'purchase_velocity' AS report, * FROM velocity
UNION ALL BY NAME SELECT 'top_vulnerable_merchants' AS report, * FROM worst
UNION ALL BY NAME SELECT 'fraud_rate_by_category' AS report, * FROM rates
