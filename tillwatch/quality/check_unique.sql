SELECT source_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variants
FROM (
    SELECT 'transaction_records' AS source_name, transaction_id AS key_value, t::VARCHAR AS content
    FROM transaction_records AS t
    UNION ALL SELECT 'transaction_metadata', transaction_id, t::VARCHAR
    FROM transaction_metadata AS t
    UNION ALL SELECT 'amount_data', transaction_id, t::VARCHAR FROM amount_data AS t
    UNION ALL SELECT 'anomaly_scores', transaction_id, t::VARCHAR FROM anomaly_scores AS t
    UNION ALL SELECT 'fraud_indicators', transaction_id, t::VARCHAR FROM fraud_indicators AS t
    UNION ALL SELECT 'transaction_category_labels', transaction_id, t::VARCHAR
    FROM transaction_category_labels AS t
    UNION ALL SELECT 'customer_data', customer_id, t::VARCHAR FROM customer_data AS t
    UNION ALL SELECT 'account_activity', customer_id, t::VARCHAR FROM account_activity AS t
    UNION ALL SELECT 'suspicious_activity', customer_id, t::VARCHAR FROM suspicious_activity AS t
    UNION ALL SELECT 'merchant_data', merchant_id, t::VARCHAR FROM merchant_data AS t
)
GROUP BY ALL
HAVING count(*) > 1
