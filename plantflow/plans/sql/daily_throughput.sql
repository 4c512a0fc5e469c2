-- Vehicles and passages per plant, production day and reporting checkpoint.
WITH p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant,
                  CASE status0 WHEN 'R500' THEN 'ZP5' WHEN 'L500' THEN 'ZP5A' WHEN 'M100' THEN 'M01'
                               WHEN 'Z700' THEN 'ZP7' WHEN 'Z900' THEN 'ZP8' WHEN 'V900' THEN 'V900' END AS status0_t
           FROM passages WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9'),
d AS (SELECT p.*, CASE WHEN strftime(p.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(p.mdatumzeit AS DATE) ELSE CAST(p.mdatumzeit AS DATE) - 1 END AS cal_date FROM p LEFT JOIN plant_schedule s ON s.factory = p.plant AND CAST(p.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
      WHERE p.plant IS NOT NULL AND p.mdatumzeit IS NOT NULL AND p.status0_t IS NOT NULL)
SELECT plant, cal_date, status0_t, count(DISTINCT (werk, spj, kanr)) AS vehicles, count(*) AS passages
FROM d GROUP BY ALL
