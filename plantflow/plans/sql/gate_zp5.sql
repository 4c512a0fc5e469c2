-- Body-shop ZP5 counters from the first passage of each reporting group and day.
WITH p0 AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
passage_rows AS (SELECT x.*, CASE WHEN strftime(x.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(x.mdatumzeit AS DATE) ELSE CAST(x.mdatumzeit AS DATE) - 1 END AS plant_date FROM p0 x LEFT JOIN plant_schedule s
                   ON s.factory = x.plant AND CAST(x.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
                 WHERE x.plant IS NOT NULL),
g AS (SELECT *, CASE status0 WHEN 'R500' THEN 'ZP5' WHEN 'L500' THEN 'ZP5A' WHEN 'M100' THEN 'M01' WHEN 'Z700' THEN 'ZP7'
                             WHEN 'Z897' THEN 'Z89X' WHEN 'Z898' THEN 'Z89X' WHEN 'Z89X' THEN 'Z89X'
                             WHEN 'Z900' THEN 'ZP8' WHEN 'V900' THEN 'V900' END AS grp
      FROM passage_rows WHERE status0 IN ('A700','R100','R480','R500','R700','L000','L100','L480','L500','L800','M100','M7X0','M795','M800','M810','Z700','Q705','Q710','Q800','Q801','Z800','Z897','Z898','Z89X','Z900','V900')),
f AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, grp, plant_date
                                                  ORDER BY mzeit NULLS FIRST, mdatumzeit, status0, plant, geraetename3 NULLS FIRST) = 1)
SELECT plant, 'ZP5' AS checkpoint, werk, spj, kanr, mdatumzeit AS capture_time, plant_date,
       CAST(CASE WHEN status0 = 'R480' THEN 1 ELSE 0 END AS INTEGER) AS bhg,
       CAST(CASE WHEN status0 = 'R480' THEN -1 ELSE 1 END AS INTEGER) AS hg,
       CAST(CASE WHEN status0 = 'R480' THEN 0 ELSE 1 END AS INTEGER) AS zs
FROM f WHERE status0 IN ('R500', 'R480')
