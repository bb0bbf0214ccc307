SELECT threshold_pct::INTEGER AS threshold_pct, count(transaction_id) AS flagged,
       count(*) FILTER (is_fraud) AS frauds_caught,
       coalesce(sum(monto) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS loss_caught,
       frauds_caught / nullif(flagged, 0) AS alert_precision,
       frauds_caught / (SELECT nullif(count(*), 0) FROM labelled WHERE is_fraud) AS fraud_recall
FROM range(101) AS thresholds (threshold_pct)
LEFT JOIN labelled ON anomaly_score > threshold_pct / 100e0
GROUP BY threshold_pct
