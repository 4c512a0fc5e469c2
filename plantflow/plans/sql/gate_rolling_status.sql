-- CPA3 rolling road: first Q710 and Q705 per vehicle, production day and status.
WITH p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
d AS (SELECT p.*, CASE WHEN strftime(p.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(p.mdatumzeit AS DATE)
                       ELSE CAST(p.mdatumzeit AS DATE) - 1 END AS plant_date
      FROM p LEFT JOIN plant_schedule s
        ON s.factory = p.plant AND CAST(p.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
      WHERE p.plant = 'CPA3' AND p.status0 IN ('Q710','Q705')),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, plant_date, status0 ORDER BY mdatumzeit) = 1)
SELECT plant, 'Rolling' AS checkpoint, werk, spj, kanr, mdatumzeit AS capture_time, plant_date,
       CAST(CASE WHEN status0 = 'Q705' THEN 1 ELSE 0 END AS INTEGER) AS bhg,
       CAST(CASE WHEN status0 = 'Q705' THEN 0 ELSE 1 END AS INTEGER) AS hg, CAST(1 AS INTEGER) AS zs
FROM f
