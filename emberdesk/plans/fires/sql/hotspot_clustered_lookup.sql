SELECT id, lat, lon, data, satelite, municipio, bioma
FROM foco_calor
WHERE data >= TIMESTAMP '2018-08-01' AND data < TIMESTAMP '2024-12-01' AND satelite = 'LUME-A'
    AND lat BETWEEN -14 AND -11 AND lon BETWEEN -46 AND -44
