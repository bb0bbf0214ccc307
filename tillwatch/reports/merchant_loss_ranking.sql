SELECT merchant_name AS nombre_comercio, merchant_location AS ubicacion,
       loss::DECIMAL(22, 2) AS total_perdido_fraude, sold AS transacciones_totales,
       rank() OVER worst_first AS ranking_riesgo,
       (sum(loss) OVER worst_first)::DECIMAL(32, 2) AS perdida_acumulada
FROM (
    SELECT merchant_name, merchant_location, sum(monto) FILTER (es_fraude = 1) AS loss,
           count(*) AS sold
    FROM facts
    GROUP BY ALL
    HAVING bool_or(es_fraude = 1)
)
WINDOW worst_first AS (ORDER BY loss DESC)
