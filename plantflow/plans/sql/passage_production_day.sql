-- Production day and schedule times of every passage with a plant and a time.
WITH p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages)
SELECT p.werk, p.spj, p.kanr, p.status0, p.mdatumzeit, p.plant,
       CASE WHEN strftime(p.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(p.mdatumzeit AS DATE)
            ELSE CAST(p.mdatumzeit AS DATE) - 1 END AS cal_date,
       s.start_time, s.end_time
FROM p LEFT JOIN plant_schedule s
  ON s.factory = p.plant AND CAST(p.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
WHERE p.plant IS NOT NULL AND p.mdatumzeit IS NOT NULL
