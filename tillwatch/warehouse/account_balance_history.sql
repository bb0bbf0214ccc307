WITH balances AS (
    SELECT customer_id, last_login, max(saldo_cuenta) AS saldo_cuenta
    FROM snapshots
    WHERE last_login IS NOT NULL AND saldo_cuenta IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM balances
    QUALIFY saldo_cuenta IS DISTINCT FROM
        lag(saldo_cuenta) OVER (PARTITION BY customer_id ORDER BY last_login)
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version_no, saldo_cuenta,
       last_login AS valid_from, lead(last_login) OVER in_time AS valid_to,
       lead(last_login) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY last_login)
