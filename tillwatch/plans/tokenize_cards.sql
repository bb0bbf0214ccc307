SELECT transaction_id, customer_id,
       upper(left(md5('CARD_' || customer_id || CASE
           WHEN transaction_id % 2 = 0 AND if(isnan(anomaly_score), NULL, anomaly_score) > 0.75
           THEN '_FRAUD_ATTEMPT' ELSE ''
       END), 16)) AS tarjeta_simulada_hash
FROM transaction_records LEFT JOIN anomaly_scores USING (transaction_id)
