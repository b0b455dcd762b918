WITH close AS (
    SELECT a.id, b.id AS other, b.satelite,
           (a.lat - b.lat)::DECIMAL(19, 6) AS north, (a.lon - b.lon)::DECIMAL(19, 6) AS east
    FROM foco_calor a
    JOIN foco_calor b ON b.data BETWEEN a.data - INTERVAL 3 HOUR AND a.data + INTERVAL 3 HOUR
    WHERE a.satelite <> b.satelite AND north * north + east * east <= 0.0001
)
SELECT id, count(other) AS confirmations, count(DISTINCT close.satelite) AS satellites,
       first(other ORDER BY north * north + east * east, other) AS nearest_id
FROM foco_calor LEFT JOIN close USING (id)
GROUP BY id
