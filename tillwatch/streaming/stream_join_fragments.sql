SELECT DISTINCT transaction_id, customer_id, merchant_id, transaction_ts,
       if(isnan(transaction_amount), NULL, transaction_amount) AS transaction_amount
FROM transaction_records
JOIN transaction_metadata USING (transaction_id)
JOIN amount_data USING (transaction_id)
