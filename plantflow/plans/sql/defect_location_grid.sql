-- Defects per site, type and 100 mm cell.
SELECT werk, type_id, CAST(floor(coordinate_x / 100) AS BIGINT) AS cell_x,
       CAST(floor(coordinate_y / 100) AS BIGINT) AS cell_y, count(*) AS defects,
       count(*) FILTER (WHERE defectstate IS DISTINCT FROM '2') AS open_defects
FROM defects WHERE coordinate_x IS NOT NULL AND coordinate_y IS NOT NULL
GROUP BY ALL
