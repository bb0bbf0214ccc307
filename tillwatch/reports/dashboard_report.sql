SELECT seleccion, coalesce(sum(monto), 0)::DECIMAL(22, 2) AS capital_auditado,
       count(transaction_id) AS volumen_operaciones,
       coalesce(sum(es_fraude), 0)::BIGINT AS incidentes_confirmados,
       sum(stored_score)::DOUBLE / nullif(count(stored_score), 0) AS riesgo_promedio,
       count(DISTINCT [category]) FILTER (transaction_id IS NOT NULL) AS categorias
FROM (VALUES ('all'), ('some'), ('none')) AS selections (seleccion)
LEFT JOIN selected_facts USING (seleccion)
GROUP BY ALL
