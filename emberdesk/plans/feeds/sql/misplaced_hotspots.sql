SELECT id, lat, lon, data, municipio,
       CASE WHEN lon BETWEEN -19 AND -8 AND lat BETWEEN -47 AND -37 THEN 'swapped'
            WHEN abs(lat) BETWEEN 8 AND 19 AND abs(lon) BETWEEN 37 AND 47 THEN 'sign'
            ELSE 'unexplained'
       END AS fault,
       CASE fault WHEN 'swapped' THEN lon WHEN 'sign' THEN -abs(lat) END AS likely_lat,
       CASE fault WHEN 'swapped' THEN lat WHEN 'sign' THEN -abs(lon) END AS likely_lon
FROM foco_calor
WHERE NOT (lat BETWEEN -19 AND -8 AND lon BETWEEN -47 AND -37)
