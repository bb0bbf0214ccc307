SELECT 'dim_clientes' AS tabla, count(*) AS filas
FROM customer_data
LEFT JOIN account_activity USING (customer_id)
LEFT JOIN suspicious_activity USING (customer_id)
UNION ALL
SELECT 'dim_comercios', count(*) FROM merchant_data
UNION ALL
SELECT 'dim_tiempo', count(DISTINCT transaction_ts + to_days(copy_no)) FROM joined, copies
UNION ALL
SELECT 'fact_transacciones', count(*) FROM joined, copies
