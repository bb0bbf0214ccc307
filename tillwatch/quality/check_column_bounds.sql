SELECT *, count(*) AS row_count
FROM (
    SELECT 'amount_data' AS source_name, 'transaction_amount' AS column_name,
           transaction_id AS key_value
    FROM amount_data
    WHERE NOT isnan(transaction_amount)
      AND TRY_CAST(transaction_amount::VARCHAR AS DECIMAL(12, 2)) IS NULL
    UNION ALL SELECT 'anomaly_scores', 'anomaly_score', transaction_id FROM anomaly_scores
    WHERE NOT isnan(anomaly_score) AND TRY_CAST(anomaly_score::VARCHAR AS DECIMAL(6, 4)) IS NULL
    UNION ALL SELECT 'account_activity', 'account_balance', customer_id FROM snapshots
    WHERE NOT isnan(account_balance) AND saldo_cuenta IS NULL
    UNION ALL SELECT 'transaction_category_labels', 'category', transaction_id
    FROM transaction_category_labels WHERE length(category) > 100
    UNION ALL SELECT 'customer_data', 'customer_name', customer_id
    FROM customer_data WHERE length(customer_name) > 100
    UNION ALL SELECT 'merchant_data', 'merchant_name', merchant_id
    FROM merchant_data WHERE length(merchant_name) > 150
    UNION ALL SELECT 'merchant_data', 'merchant_location', merchant_id
    FROM merchant_data WHERE length(merchant_location) > 150
)
GROUP BY ALL
