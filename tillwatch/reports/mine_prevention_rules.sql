WITH described AS (
    SELECT category, hour(transaction_ts) <= 5 AS is_night, anomaly_score > 0.75 AS high_score,
           CASE WHEN transaction_amount < 2 THEN 'tiny' WHEN transaction_amount >= 200 THEN 'large'
                ELSE 'usual' END AS amount_band, is_fraud
    FROM labelled
    WHERE transaction_ts IS NOT NULL AND category IS NOT NULL
      AND isfinite(transaction_amount) AND transaction_amount > 0
), candidates AS (
    SELECT category, is_night, high_score, amount_band, count(*) AS transactions,
           count(*) FILTER (is_fraud) AS frauds,
           grouping(category, is_night, high_score, amount_band) AS unset
    FROM described
    GROUP BY CUBE (category, is_night, high_score, amount_band)
)
SELECT narrow.* EXCLUDE (unset),
       (narrow.frauds * overall.transactions) / (overall.frauds * narrow.transactions) AS lift
FROM candidates AS narrow, (FROM candidates WHERE unset = 15) AS overall
WHERE narrow.frauds >= 10
  AND narrow.frauds * overall.transactions >= 3 * overall.frauds * narrow.transactions
  AND NOT EXISTS (
      FROM candidates AS broad
      WHERE broad.unset <> narrow.unset
        AND (broad.category IS NULL OR broad.category = narrow.category)
        AND (broad.is_night IS NULL OR broad.is_night = narrow.is_night)
        AND (broad.high_score IS NULL OR broad.high_score = narrow.high_score)
        AND (broad.amount_band IS NULL OR broad.amount_band = narrow.amount_band)
        AND broad.frauds * narrow.transactions >= narrow.frauds * broad.transactions
  )
