SELECT merchant_name AS nombre_comercio, merchant_location AS ubicacion,
       (sum(monto) FILTER (es_fraude = 1))::DECIMAL(22, 2) AS total_perdido_fraude,
       count(*) AS transacciones_totales,
       rank() OVER (ORDER BY total_perdido_fraude DESC) AS ranking_riesgo
FROM facts
GROUP BY merchant_name, merchant_location
HAVING bool_or(es_fraude = 1)
ORDER BY ranking_riesgo, merchant_name NULLS LAST, merchant_location NULLS LAST
LIMIT 5
