SELECT transaction_id, CASE
           WHEN transaction_ts IS NULL THEN 'no_time'
           WHEN (customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE
               THEN 'unknown_customer'
           WHEN (merchant_id IN (SELECT merchant_id FROM merchants)) IS NOT TRUE
               THEN 'unknown_merchant'
           ELSE 'bad_amount'
       END AS reason,
       customer_id, merchant_id, transaction_ts AS fecha_completa, transaction_amount AS monto,
       es_fraude, count(*) AS row_count
FROM staged ANTI JOIN facts USING (transaction_id)
GROUP BY ALL
