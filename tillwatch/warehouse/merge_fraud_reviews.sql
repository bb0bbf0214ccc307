SELECT transaction_id, customer_id, coalesce(fraud_indicator, 0) AS original_flag,
       coalesce(verdict, fraud_indicator, 0) AS es_fraude, review_id, reviewed_at
FROM sales LEFT JOIN verdicts USING (transaction_id)
WHERE is_recorded
