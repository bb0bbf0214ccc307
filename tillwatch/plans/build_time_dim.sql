SELECT moment AS fecha_completa, year(moment)::INTEGER AS anio, month(moment)::INTEGER AS mes,
       day(moment)::INTEGER AS dia, hour(moment)::INTEGER AS hora,
       minute(moment)::INTEGER AS minuto, isodow(moment)::INTEGER AS dia_semana,
       isodow(moment) >= 6 AS es_fin_de_semana
FROM (SELECT DISTINCT transaction_ts + to_days(copy_no) AS moment FROM joined, copies)
WHERE moment IS NOT NULL
