SELECT charge.transaction_id, charge.customer_id, charge.transaction_ts, charge.monto,
       count(*) AS probes, min(probe.transaction_ts) AS first_probe_ts
FROM bought AS charge
JOIN bought AS probe
    ON probe.customer_id = charge.customer_id
    AND probe.transaction_ts >= charge.transaction_ts - INTERVAL 60 MINUTES
    AND probe.transaction_ts < charge.transaction_ts
WHERE charge.monto >= 50 AND probe.monto > 0 AND probe.monto < 2
GROUP BY ALL
HAVING count(*) >= 2
