WITH binned AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, anomaly_score,
           least(9, floor(anomaly_score * 10)) AS score_bin
    FROM sales
    WHERE sale_date IS NOT NULL AND anomaly_score BETWEEN 0 AND 1
), shares AS (
    SELECT month_start, (count(*) FILTER (score_bin = n) + 1) / (count(*) + 10) AS p,
           first_value(p) OVER (PARTITION BY n ORDER BY month_start) AS q
    FROM binned, range(10) AS bins (n)
    GROUP BY month_start, n
)
SELECT *
FROM (
    SELECT month_start, count(*) AS scored, avg(anomaly_score) AS mean_score,
           count(*) FILTER (anomaly_score > 0.75) / count(*) AS high_share
    FROM binned
    GROUP BY ALL
)
JOIN (SELECT month_start, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL)
    USING (month_start)
