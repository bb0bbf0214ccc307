SELECT transaction_id, bought.customer_id, transaction_ts, monto, last_login, saldo_cuenta,
       monto > saldo_cuenta AS exceeds_balance
FROM bought
ASOF LEFT JOIN (
    SELECT customer_id, last_login, max(saldo_cuenta) AS saldo_cuenta
    FROM snapshots
    WHERE last_login IS NOT NULL AND saldo_cuenta IS NOT NULL
    GROUP BY ALL
) AS known ON known.customer_id = bought.customer_id AND transaction_ts >= last_login
