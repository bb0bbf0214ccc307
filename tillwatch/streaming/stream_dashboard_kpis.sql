SELECT category AS categoria, coalesce(sum(monto), 0)::DECIMAL(22, 2) AS capital_auditado,
       count(*) AS volumen_operaciones,
       coalesce(sum(fraud_indicator), 0)::BIGINT AS incidentes_confirmados,
       sum(score)::DOUBLE / nullif(count(score), 0) AS riesgo_promedio
FROM (SELECT *, TRY_CAST(anomaly_score::VARCHAR AS DECIMAL(6, 4)) AS score FROM sales)
WHERE is_recorded
GROUP BY ALL
