WITH chosen AS (
    SELECT sale.*, merchant_name AS nombre_comercio
    FROM run_etl AS sale JOIN merchants ON merchants.merchant_id::VARCHAR = sale.merchant_id
    WHERE categoria IN ('Groceries', 'Web', 'Apparel, "outlet"', 'Toys') OR categoria IS NULL
), tiles AS (
    SELECT 'kpis' AS tile, coalesce(sum(monto), 0) AS amount, count(*) AS total,
           coalesce(sum(es_fraude), 0) AS flagged,
           sum(anomaly_score)::DOUBLE / nullif(count(anomaly_score), 0) AS riesgo_promedio
    FROM chosen
    UNION ALL BY NAME (
        SELECT 'merchants' AS tile, nombre_comercio, sum(monto) AS amount
        FROM chosen
        WHERE es_fraude = 1 AND nombre_comercio IS NOT NULL
        GROUP BY nombre_comercio
        ORDER BY amount DESC, nombre_comercio
        LIMIT 5
    )
    UNION ALL BY NAME
    SELECT 'categories' AS tile, categoria, count(*) AS total, sum(es_fraude) AS flagged,
           100e0 * sum(es_fraude) / count(*) AS pct_fraude
    FROM chosen
    WHERE categoria IS NOT NULL
    GROUP BY categoria
)
SELECT tile, nombre_comercio, categoria, amount::DECIMAL(22, 2) AS monto, total,
       flagged::BIGINT AS fraudes, riesgo_promedio, pct_fraude,
       100 * pct_fraude / nullif(sum(pct_fraude) OVER (), 0) AS participacion
FROM tiles
