SELECT category, count(*) FILTER (is_fraud) AS frauds, count(*) FILTER (NOT is_fraud) AS legitimate,
       (sum(mean_rank) FILTER (is_fraud) - frauds * (frauds + 1) / 2)
           / nullif(frauds * legitimate, 0) AS auc
FROM (
    SELECT category, is_fraud, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM labelled
    WINDOW by_score AS (PARTITION BY category ORDER BY anomaly_score)
)
GROUP BY category
