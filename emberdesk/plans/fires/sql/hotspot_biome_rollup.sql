SELECT CASE grouping(year, month, bioma)
           WHEN 0 THEN 'month_biome' WHEN 2 THEN 'year_biome' WHEN 3 THEN 'year'
           WHEN 6 THEN 'biome' ELSE 'total'
       END AS level,
       year, month, bioma, count(*) AS detections, count(DISTINCT data::DATE) AS fire_days,
       count(DISTINCT municipio) AS municipalities
FROM (SELECT *, year(data)::INT AS year, month(data)::INT AS month FROM foco_calor)
GROUP BY GROUPING SETS ((year, month, bioma), (year, bioma), (year), (bioma), ())
HAVING count(*) > 0
