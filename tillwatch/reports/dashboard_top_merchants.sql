SELECT seleccion, merchant_name AS nombre_comercio, loss::DECIMAL(22, 2) AS monto
FROM (
    SELECT seleccion, merchant_name, sum(monto) AS loss
    FROM selected_facts
    WHERE es_fraude = 1 AND merchant_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY seleccion ORDER BY loss DESC, merchant_name) <= 5
