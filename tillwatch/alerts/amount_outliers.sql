WITH spending AS (
    SELECT transaction_id, customer_id, monto FROM sales WHERE monto > 0
), quartiles AS (
    SELECT customer_id, list(monto ORDER BY monto)[(count(*) + 3) // 4] AS lower_quartile,
           list(monto ORDER BY monto)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM spending
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT * FROM spending JOIN quartiles USING (customer_id)
WHERE monto > upper_quartile + 3 * (upper_quartile - lower_quartile)
