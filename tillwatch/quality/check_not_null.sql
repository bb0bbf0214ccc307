SELECT column_name, is_required, count(transaction_id) AS staged_rows,
       count(transaction_id) FILTER (NOT has_row) AS absent_rows,
       count(transaction_id) FILTER (has_row AND is_empty) AS null_rows
FROM (
    VALUES ('customer_id', true), ('merchant_id', true), ('transaction_ts', true),
           ('transaction_amount', true), ('anomaly_score', false), ('fraud_indicator', false),
           ('category', false)
) AS checked (column_name, is_required)
LEFT JOIN (
    SELECT 'customer_id' AS column_name, transaction_id, customer_id IS NULL AS is_empty,
           true AS has_row
    FROM joined
    UNION ALL SELECT 'merchant_id', transaction_id, merchant_id IS NULL,
           transaction_id IN (SELECT transaction_id FROM transaction_metadata) FROM joined
    UNION ALL SELECT 'transaction_ts', transaction_id, transaction_ts IS NULL,
           transaction_id IN (SELECT transaction_id FROM transaction_metadata) FROM joined
    UNION ALL SELECT 'transaction_amount', transaction_id, transaction_amount IS NULL,
           transaction_id IN (SELECT transaction_id FROM amount_data) FROM joined
    UNION ALL SELECT 'anomaly_score', transaction_id, anomaly_score IS NULL,
           transaction_id IN (SELECT transaction_id FROM anomaly_scores) FROM joined
    UNION ALL SELECT 'fraud_indicator', transaction_id, fraud_indicator IS NULL,
           transaction_id IN (SELECT transaction_id FROM fraud_indicators) FROM joined
    UNION ALL SELECT 'category', transaction_id, category IS NULL,
           transaction_id IN (SELECT transaction_id FROM transaction_category_labels) FROM joined
) USING (column_name)
GROUP BY ALL
