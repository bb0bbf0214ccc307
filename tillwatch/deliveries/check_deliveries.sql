WITH counts AS (
    SELECT delivery_id, required,
           count(*) FILTER (source_name = required AND csv_text <> '') AS files
    FROM csv_deliveries, unnest([
        'account_activity', 'amount_data', 'anomaly_scores', 'customer_data', 'fraud_indicators',
        'merchant_data', 'suspicious_activity', 'transaction_category_labels',
        'transaction_metadata', 'transaction_records'
    ]) AS names (required)
    GROUP BY ALL
)
SELECT delivery_id, sum(files)::BIGINT AS file_count,
       coalesce(string_agg(required, ',' ORDER BY required) FILTER (files = 0), '')
           AS missing_sources,
       coalesce(string_agg(required, ',' ORDER BY required) FILTER (files > 1), '')
           AS repeated_sources,
       bool_and(files = 1) AS loadable
FROM counts
GROUP BY ALL
