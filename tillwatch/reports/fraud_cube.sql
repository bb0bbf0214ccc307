SELECT grouping(merchant_location, category, is_payday)::INTEGER AS rolled_up,
       merchant_location, category, is_payday, count(*) AS transactions,
       coalesce(sum(monto), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS frauds,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss
FROM (
    SELECT *, day(sale_date) = 15 OR sale_date = last_day(sale_date) AS is_payday
    FROM sales LEFT JOIN merchants USING (merchant_id)
    WHERE sale_date IS NOT NULL
)
GROUP BY CUBE (merchant_location, category, is_payday)
HAVING count(*) > 0
