SELECT customer_id::VARCHAR AS customer_id, customer_name AS nombre, age AS edad,
       address AS direccion, saldo_cuenta, last_login AS ultimo_login,
       coalesce(suspicious_flag, 0) AS es_sospechoso
FROM customer_data
LEFT JOIN snapshots USING (customer_id)
LEFT JOIN suspicious_activity USING (customer_id)
