SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS transactions,
       count(verdict) AS reviewed,
       count(*) FILTER (NOT is_fraud AND verdict = 1) AS frauds_found,
       count(*) FILTER (is_fraud AND verdict <> 1) AS frauds_cleared,
       quantile_cont(reviewed_at::DATE - sale_date, 0.5) AS median_days,
       quantile_cont(reviewed_at::DATE - sale_date, 0.95) AS p95_days
FROM sales LEFT JOIN verdicts USING (transaction_id)
WHERE sale_date IS NOT NULL
GROUP BY ALL
