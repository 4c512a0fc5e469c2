-- Hours from first R100 to the first V900 at or after it, per vehicle.
WITH v AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9' AND mdatumzeit IS NOT NULL),
r AS (SELECT werk, spj, kanr, min(mdatumzeit) AS r100_time FROM v WHERE status0 = 'R100' GROUP BY ALL),
s AS (SELECT r.werk, r.spj, r.kanr, r.r100_time, v.mdatumzeit, v.plant FROM r JOIN v USING (werk, spj, kanr)
      WHERE v.status0 = 'V900' AND v.mdatumzeit >= r.r100_time
      QUALIFY row_number() OVER (PARTITION BY r.werk, r.spj, r.kanr ORDER BY v.mdatumzeit, v.plant NULLS FIRST) = 1)
SELECT werk, spj, kanr, plant, r100_time, mdatumzeit AS v900_time,
       (epoch_us(mdatumzeit) - epoch_us(r100_time)) / 3.6e9 AS lead_hours
FROM s
