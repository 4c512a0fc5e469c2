-- Valid passages of the fact checkpoints with plant, shop and reporting name.
SELECT werk, spj, kanr, status0, mdatumzeit,
       CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant,
       CASE WHEN status0 IN ('M000','M100','Z700','Z900','V900','Z897','Z898','Z89X') THEN 'A'
            WHEN status0 IN ('R100','R500') THEN 'B'
            WHEN status0 IN ('L100','L500','L800') THEN 'P' END AS status0_s,
       CASE status0 WHEN 'R500' THEN 'ZP5' WHEN 'L500' THEN 'ZP5A' WHEN 'M100' THEN 'M01' WHEN 'Z700' THEN 'ZP7' WHEN 'Z897' THEN 'Z89X' WHEN 'Z898' THEN 'Z89X' WHEN 'Z89X' THEN 'Z89X' WHEN 'Z900' THEN 'ZP8' WHEN 'V900' THEN 'V900' END AS status0_t
FROM passages
WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9' AND status0 IN ('A700','R100','R480','R500','R700','L000','L100','L480','L500','L800','M100','M7X0','M795','M800','M810','Z700','Q705','Q710','Q800','Q801','Z800','Z897','Z898','Z89X','Z900','V900')
