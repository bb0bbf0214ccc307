SELECT key_type, key_value, count(*) AS rows_estimate,
       (sum(count(*)) OVER (PARTITION BY key_type))::BIGINT AS feed_rows
FROM (
    SELECT 'customer' AS key_type, customer_id AS key_value FROM transaction_records
    UNION ALL
    SELECT 'merchant', merchant_id FROM transaction_metadata
)
WHERE key_value IS NOT NULL
GROUP BY key_type, key_value
QUALIFY rows_estimate * 200 >= feed_rows
