WITH matched AS (
    SELECT * FROM staged JOIN customers USING (customer_id) JOIN merchants USING (merchant_id)
), rules AS (
    SELECT 'customer_unique' AS rule_name, count(*) AS violations
    FROM (
        SELECT customer_id
        FROM customer_data
        LEFT JOIN account_activity USING (customer_id)
        LEFT JOIN suspicious_activity USING (customer_id)
        GROUP BY ALL HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'merchant_unique', count(*)
    FROM (SELECT merchant_id FROM merchant_data GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'customer_bounds', count(DISTINCT customer_id)
    FROM customers LEFT JOIN snapshots USING (customer_id)
    WHERE length(customer_name) > 100 OR (NOT isnan(account_balance) AND saldo_cuenta IS NULL)
    UNION ALL
    SELECT 'merchant_bounds', count(*) FROM merchants
    WHERE length(merchant_name) > 150 OR length(merchant_location) > 150
    UNION ALL
    SELECT 'time_required', count(*) FROM staged WHERE transaction_ts IS NULL
    UNION ALL
    SELECT 'amount_required', count(*) FROM matched WHERE transaction_amount IS NULL
    UNION ALL
    SELECT 'number_bounds', count(*) FROM matched
    WHERE (transaction_amount IS NOT NULL AND monto IS NULL)
       OR (anomaly_score IS NOT NULL AND stored_score IS NULL)
    UNION ALL
    SELECT 'category_bounds', count(*) FROM matched WHERE length(category) > 100
)
SELECT *, max(violations) OVER () = 0 AS loaded FROM rules
