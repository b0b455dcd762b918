SELECT floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, count(*) AS detections,
       count(DISTINCT year(data))::INT AS fire_years, min(year(data))::INT AS first_year,
       max(year(data))::INT AS last_year,
       (last_year - first_year) / (fire_years - 1) AS mean_return_years,
       count(DISTINCT month(data))::INT AS months_of_year,
       fire_years >= 4 AND 3 * count(DISTINCT data::DATE) FILTER (month(data) <= 6)
           >= count(DISTINCT data::DATE) AS persistent
FROM foco_calor
GROUP BY 1, 2
HAVING fire_years >= 2
