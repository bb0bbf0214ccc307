SELECT *, 100 * pct_fraude / nullif(sum(pct_fraude) OVER (PARTITION BY seleccion), 0)
           AS participacion
FROM (
    SELECT seleccion, category AS categoria, count(*) AS total, sum(es_fraude)::BIGINT AS fraudes,
           100e0 * sum(es_fraude) / count(*) AS pct_fraude
    FROM selected_facts
    WHERE category IS NOT NULL
    GROUP BY ALL
)
