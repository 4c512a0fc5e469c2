-- Shifted vehicles and swapped pairs between paint and assembly, every pair of a day compared.
WITH p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9' AND mdatumzeit IS NOT NULL),
l AS (SELECT plant, werk, spj, kanr, min(mdatumzeit) AS l FROM p WHERE status0 = 'L500' AND plant IS NOT NULL GROUP BY ALL),
m AS (SELECT plant, werk, spj, kanr, l, min(mdatumzeit) AS m FROM p JOIN l USING (plant, werk, spj, kanr)
      WHERE status0 = 'M100' AND mdatumzeit >= l GROUP BY ALL),
n AS (SELECT plant, CAST(m AS DATE) AS cal_date,
             row_number() OVER (PARTITION BY plant, CAST(m AS DATE) ORDER BY m, werk, spj, kanr) AS a,
             row_number() OVER (PARTITION BY plant, CAST(m AS DATE) ORDER BY l, werk, spj, kanr) AS b FROM m),
s AS (SELECT x.plant, x.cal_date, count(*) AS swapped FROM n x JOIN n y USING (plant, cal_date) WHERE x.a < y.a AND x.b > y.b GROUP BY ALL)
SELECT plant, cal_date, count(*) AS vehicles, count(*) FILTER (WHERE a = b) AS in_place, avg(abs(a - b)) AS mean_shift,
       max(abs(a - b)) AS max_shift, coalesce(any_value(swapped), 0) AS swapped_pairs
FROM n LEFT JOIN s USING (plant, cal_date) GROUP BY plant, cal_date
