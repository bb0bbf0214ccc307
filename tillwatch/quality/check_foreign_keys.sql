SELECT source_name, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'transaction_records' AS source_name, 'customer_id' AS column_name,
           customer_id AS key_value
    FROM transaction_records
    UNION ALL SELECT 'account_activity', 'customer_id', customer_id FROM account_activity
    UNION ALL SELECT 'suspicious_activity', 'customer_id', customer_id FROM suspicious_activity
    UNION ALL SELECT 'transaction_metadata', 'merchant_id', merchant_id FROM transaction_metadata
    UNION ALL SELECT 'transaction_metadata', 'transaction_id', transaction_id
    FROM transaction_metadata
    UNION ALL SELECT 'amount_data', 'transaction_id', transaction_id FROM amount_data
    UNION ALL SELECT 'anomaly_scores', 'transaction_id', transaction_id FROM anomaly_scores
    UNION ALL SELECT 'fraud_indicators', 'transaction_id', transaction_id FROM fraud_indicators
    UNION ALL SELECT 'transaction_category_labels', 'transaction_id', transaction_id
    FROM transaction_category_labels
)
ANTI JOIN (
    SELECT 'customer_id' AS column_name, customer_id AS key_value FROM customer_data
    UNION ALL SELECT 'merchant_id', merchant_id FROM merchant_data
    UNION ALL SELECT 'transaction_id', transaction_id FROM transaction_records
) USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
