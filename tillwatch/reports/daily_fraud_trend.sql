WITH dated AS (
    SELECT * FROM sales WHERE sale_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM dated
), daily AS (
    SELECT grid.category, grid.sale_date, count(transaction_id) AS transactions,
           count(*) FILTER (is_fraud) AS frauds,
           coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_loss
    FROM (SELECT * FROM (SELECT DISTINCT category FROM dated), calendar) AS grid
    LEFT JOIN dated
        ON dated.category IS NOT DISTINCT FROM grid.category AND dated.sale_date = grid.sale_date
    GROUP BY ALL
)
SELECT *, sum(frauds) OVER week / nullif(sum(transactions) OVER week, 0) AS fraud_rate_7d,
       (sum(fraud_loss) OVER (PARTITION BY category ORDER BY sale_date))::DECIMAL(32, 2)
           AS cumulative_loss
FROM daily
WINDOW week AS (PARTITION BY category ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING)
