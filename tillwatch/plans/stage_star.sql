SELECT transaction_id + copy_no * stride AS transaction_id, customer_id, merchant_id,
       transaction_ts + to_days(copy_no) AS fecha_completa,
       transaction_amount * (1 + copy_no * 0.005e0) AS monto,
       anomaly_score, category AS categoria, es_fraude, tarjeta_simulada_hash
FROM staged, copies
