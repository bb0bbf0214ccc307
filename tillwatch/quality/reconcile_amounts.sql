SELECT transaction_id, issue, till_amount, settled_amount,
       (settled_amount - till_amount)::DECIMAL(13, 2) AS difference
FROM (
    SELECT transaction_id, TRY_CAST(amount::VARCHAR AS DECIMAL(12, 2)) AS till_amount,
           TRY_CAST(transaction_amount::VARCHAR AS DECIMAL(12, 2)) AS settled_amount,
           CASE WHEN at_till IS NULL THEN 'no_record'
                WHEN settled IS NULL THEN 'no_settlement'
                WHEN till_amount IS NULL OR settled_amount IS NULL THEN 'unusable'
                WHEN till_amount <> settled_amount THEN 'different' END AS issue
    FROM (SELECT DISTINCT *, true AS at_till FROM transaction_records)
    FULL JOIN (SELECT DISTINCT *, true AS settled FROM amount_data) USING (transaction_id)
)
WHERE issue IS NOT NULL
