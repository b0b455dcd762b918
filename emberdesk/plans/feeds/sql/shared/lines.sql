cells AS (
    SELECT DISTINCT linha_id, feed, periodo, recebido_em,
           nullif(nullif(nullif(nullif(
               COLUMNS(* EXCLUDE (linha_id, feed, periodo, recebido_em)), ''), 'NA'), 'NaN'), 'null'
           ) AS '\0'
    FROM foco_linha
),
typed AS (
    SELECT * EXCLUDE (lat, lon), cells.lat AS lat_text, cells.lon AS lon_text,
           regexp_full_match(cells.lat, ' *[+-]?\d+(\.\d+)? *') AS lat_is_number,
           regexp_full_match(cells.lon, ' *[+-]?\d+(\.\d+)? *') AS lon_is_number,
           try_cast(round(try_cast(if(lat_is_number, cells.lat, NULL) AS DECIMAL(38, 24)), 6)
               AS DECIMAL(10, 6)) AS lat,
           try_cast(round(try_cast(if(lon_is_number, cells.lon, NULL) AS DECIMAL(38, 24)), 6)
               AS DECIMAL(10, 6)) AS lon,
           if(
               regexp_full_match(data_hora_gmt, '\d{4}.\d\d.\d\d \d\d:\d\d:\d\d'),
               try_strptime(data_hora_gmt, ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']),
               NULL
           ) AS data
    FROM cells
),
judged AS (
    SELECT *, CASE
        WHEN estado IS DISTINCT FROM 'BAHIA' THEN 'other_state'
        WHEN lat_text IS NULL OR lon_text IS NULL THEN 'missing_coordinate'
        WHEN data IS NULL THEN 'bad_time'
        WHEN NOT (lat_is_number AND lon_is_number) THEN 'bad_number'
        WHEN lat IS NULL OR lon IS NULL THEN 'overflow'
        WHEN length(satelite) > 30 OR length(municipio) > 100 OR length(pais) > 50
            OR length(bioma) > 50 THEN 'too_long'
        ELSE 'ok'
    END AS verdict
    FROM typed
),
keyed AS (FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL AND data IS NOT NULL),
counted AS (FROM keyed WHERE estado = 'BAHIA')
