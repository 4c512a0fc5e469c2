-- Share of each model series among vehicles starting assembly per plant and day.
WITH cat AS (SELECT code_6, modell AS series_name FROM model_catalog
             QUALIFY row_number() OVER (PARTITION BY code_6 ORDER BY modell, brand NULLS FIRST) = 1),
o AS (SELECT DISTINCT werk, spj, knr, trim(modell) AS code_6 FROM vehicle_orders),
p0 AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
passage_rows AS (SELECT x.*, CASE WHEN strftime(x.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(x.mdatumzeit AS DATE) ELSE CAST(x.mdatumzeit AS DATE) - 1 END AS plant_date FROM p0 x LEFT JOIN plant_schedule s
                   ON s.factory = x.plant AND CAST(x.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
                 WHERE x.plant IS NOT NULL),
m AS (SELECT DISTINCT x.plant, x.plant_date AS cal_date, coalesce(cat.series_name, 'OTHERS') AS series_name,
             x.werk, x.spj, x.kanr
      FROM passage_rows x LEFT JOIN o ON o.werk = x.werk AND o.spj = x.spj AND o.knr = x.knr1
      LEFT JOIN cat ON cat.code_6 = o.code_6
      WHERE x.status0 = 'M100' AND x.knr1 IS NOT NULL AND substring(x.knr1, 3, 1) <> '9'),
d AS (SELECT plant, cal_date, count(DISTINCT (werk, spj, kanr)) AS n FROM m GROUP BY ALL)
SELECT m.plant, m.cal_date, m.series_name, count(*) AS vehicles, count(*) / any_value(d.n) AS share
FROM m JOIN d USING (plant, cal_date) GROUP BY ALL
