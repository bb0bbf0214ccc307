SELECT *, row_number() OVER (PARTITION BY tabla ORDER BY natural_key) AS surrogate_key
FROM (
    SELECT 'dim_clientes' AS tabla, customer_id::VARCHAR AS natural_key FROM customer_data
    UNION
    SELECT 'dim_comercios', merchant_id::VARCHAR FROM merchant_data
    UNION
    SELECT 'dim_tiempo', strftime(transaction_ts, '%Y-%m-%d %H:%M:%S.%f') FROM transaction_metadata
)
WHERE natural_key IS NOT NULL
