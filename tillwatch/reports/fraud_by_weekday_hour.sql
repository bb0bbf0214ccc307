SELECT dia_semana::INTEGER AS dia_semana, hora::INTEGER AS hora,
       count(transaction_id) AS transactions, count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss,
       frauds / nullif(transactions, 0) AS fraud_rate
FROM (SELECT * FROM range(1, 8) AS days (dia_semana), range(24) AS hours (hora))
LEFT JOIN sales ON isodow(transaction_ts) = dia_semana AND hour(transaction_ts) = hora
GROUP BY dia_semana, hora
