WITH losses AS (
    SELECT merchant_id, date_trunc('month', sale_date)::DATE AS month_start,
           sum(monto)::DECIMAL(22, 2) AS loss
    FROM sales
    WHERE is_fraud AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_location, this.month_start,
       (row_number() OVER (
           PARTITION BY merchant_location, this.month_start
           ORDER BY this.loss DESC, this.merchant_id
       ))::INTEGER AS audit_rank,
       this.merchant_id, merchant_name, this.loss AS fraud_loss,
       coalesce(earlier.loss, 0)::DECIMAL(22, 2) AS previous_loss
FROM losses AS this
JOIN merchants USING (merchant_id)
LEFT JOIN losses AS earlier
    ON earlier.merchant_id = this.merchant_id
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE merchant_location IS NOT NULL AND this.loss > 0
QUALIFY audit_rank <= 3
