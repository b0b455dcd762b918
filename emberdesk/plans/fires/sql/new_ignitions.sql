WITH preceded AS (
    SELECT a.id, (a.lat - b.lat)::DECIMAL(19, 6) AS north, (a.lon - b.lon)::DECIMAL(19, 6) AS east
    FROM foco_calor a JOIN foco_calor b ON b.data < a.data AND b.data >= a.data - INTERVAL 72 HOUR
    WHERE north * north + east * east <= 0.0004
)
SELECT id, data, municipio FROM foco_calor ANTI JOIN preceded USING (id)
