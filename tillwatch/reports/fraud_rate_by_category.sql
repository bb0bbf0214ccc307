SELECT category AS categoria, sold AS transacciones_totales, frauds AS fraudes_detectados,
       (((20000 * frauds + sold) // (2 * sold)) * 0.01)::DECIMAL(5, 2)
           AS porcentaje_efectivo_fraude
FROM (
    SELECT category, count(*) AS sold, count(*) FILTER (es_fraude = 1) AS frauds
    FROM facts
    GROUP BY ALL
)
