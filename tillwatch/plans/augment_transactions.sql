SELECT transaction_id + copy_no * stride AS transaction_id, copy_no, customer_id, merchant_id,
       transaction_ts + to_days(copy_no) AS transaction_ts,
       if(isnan(transaction_amount), NULL, transaction_amount) * (1 + copy_no * 0.005e0)
           AS transaction_amount
FROM transaction_records
LEFT JOIN transaction_metadata USING (transaction_id)
LEFT JOIN amount_data USING (transaction_id), copies
