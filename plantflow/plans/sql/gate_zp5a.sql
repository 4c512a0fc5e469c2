-- Paint-shop ZP5A counters from every first passage per status and day.
WITH p0 AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
passage_rows AS (SELECT x.*, CASE WHEN strftime(x.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(x.mdatumzeit AS DATE) ELSE CAST(x.mdatumzeit AS DATE) - 1 END AS plant_date FROM p0 x LEFT JOIN plant_schedule s
                   ON s.factory = x.plant AND CAST(x.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
                 WHERE x.plant IS NOT NULL),
f AS (SELECT * FROM passage_rows WHERE plant IN ('CPM','CPA3','CPH2','CPC','CPY') AND status0 IN ('L500','L480')
      QUALIFY rank() OVER (PARTITION BY werk, spj, kanr, plant_date, status0 ORDER BY mdatumzeit) = 1)
SELECT plant, 'ZP5A' AS checkpoint, werk, spj, kanr, mdatumzeit AS capture_time, plant_date,
       CAST(CASE WHEN status0 = 'L480' THEN 1 ELSE 0 END AS INTEGER) AS bhg,
       CAST(CASE WHEN status0 = 'L480' THEN -1 ELSE 1 END AS INTEGER) AS hg,
       CAST(CASE WHEN status0 = 'L480' THEN 0 ELSE 1 END AS INTEGER) AS zs
FROM f
