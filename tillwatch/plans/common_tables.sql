-- The tables that the jobs' SQL definitions share.
-- Doubles become decimals through text, so that the printed value is what gets rounded.
-- NaN is found with isnan: Parquet statistics omit it, so DuckDB may skip a comparison with it.
WITH
-- The six fragments joined as they are: repeats multiply, and NaN is null.
joined AS (
    SELECT transaction_id, if(isnan(amount), NULL, amount) AS amount, customer_id, transaction_ts,
           merchant_id,
           if(isnan(transaction_amount), NULL, transaction_amount) AS transaction_amount,
           if(isnan(anomaly_score), NULL, anomaly_score) AS anomaly_score, fraud_indicator, category
    FROM transaction_records
    LEFT JOIN transaction_metadata USING (transaction_id)
    LEFT JOIN amount_data USING (transaction_id)
    LEFT JOIN anomaly_scores USING (transaction_id)
    LEFT JOIN fraud_indicators USING (transaction_id)
    LEFT JOIN transaction_category_labels USING (transaction_id)
),
staged AS (
    SELECT *,
           TRY_CAST(transaction_amount::VARCHAR AS DECIMAL(12, 2)) AS monto,
           TRY_CAST(anomaly_score::VARCHAR AS DECIMAL(6, 4)) AS stored_score,
           coalesce(fraud_indicator, 0) AS es_fraude,
           upper(left(md5('CARD_' || customer_id || CASE
               WHEN transaction_id % 2 = 0 AND anomaly_score > 0.75 THEN '_FRAUD_ATTEMPT' ELSE ''
           END), 16)) AS tarjeta_simulada_hash
    FROM joined
),
copies AS (
    SELECT unnest(range(15))::INTEGER AS copy_no,
           ((max(transaction_id) - min(transaction_id)) // 50000 + 1) * 50000 AS stride
    FROM transaction_records
),
customers AS (SELECT DISTINCT * FROM customer_data),
merchants AS (SELECT DISTINCT * FROM merchant_data),
suspects AS (SELECT DISTINCT customer_id FROM suspicious_activity WHERE suspicious_flag = 1),
snapshots AS (
    SELECT *, TRY_CAST(account_balance::VARCHAR AS DECIMAL(12, 2)) AS saldo_cuenta
    FROM account_activity
),
-- The staged rows that a load stores.
facts AS (
    SELECT * FROM staged JOIN customers USING (customer_id) JOIN merchants USING (merchant_id)
    WHERE transaction_ts IS NOT NULL AND monto IS NOT NULL
),
selected_facts AS (
    SELECT 'all' AS seleccion, * FROM facts
    UNION ALL
    SELECT 'some', * FROM facts
    WHERE category IN ('Web', 'Trips', 'Electronics') OR category IS NULL
),
-- One row per transaction, whatever fragments it lacks.
sales AS (
    SELECT *,
           TRY_CAST(transaction_amount::VARCHAR AS DECIMAL(12, 2)) AS monto,
           transaction_ts::DATE AS sale_date,
           coalesce(fraud_indicator = 1, false) AS is_fraud
    FROM (SELECT DISTINCT *, true AS is_recorded FROM transaction_records)
    FULL JOIN (SELECT DISTINCT * FROM transaction_metadata) USING (transaction_id)
    FULL JOIN (SELECT DISTINCT * FROM amount_data) USING (transaction_id)
    FULL JOIN (
        SELECT DISTINCT * FROM anomaly_scores WHERE NOT isnan(anomaly_score)
    ) USING (transaction_id)
    FULL JOIN (SELECT DISTINCT * FROM fraud_indicators) USING (transaction_id)
    FULL JOIN (SELECT DISTINCT * FROM transaction_category_labels) USING (transaction_id)
),
bought AS (SELECT * FROM sales WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL),
labelled AS (
    SELECT * FROM sales WHERE anomaly_score BETWEEN 0 AND 1 AND fraud_indicator IN (0, 1)
),
verdicts AS (
    SELECT transaction_id, fraud_indicator AS verdict, review_id, reviewed_at
    FROM fraud_reviews
    WHERE fraud_indicator IS NOT NULL AND reviewed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
)
