-- Vehicles in progress whose latest reading fell on a day with readings out of limits.
WITH p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE substring(knr1, 3, 1) <> '9'),
o AS (SELECT DISTINCT werk, spj, knr FROM vehicle_orders WHERE vzgi = '766'),
q AS (SELECT p.* FROM p WHERE p.plant IS NOT NULL AND (werk, spj, knr1) IN (SELECT * FROM o)),
e AS (SELECT * FROM q UNION ALL SELECT * REPLACE ('CPH2B1' AS plant) FROM q WHERE werk = 'C6' AND anlbgr3 LIKE '%J'
      UNION ALL SELECT * REPLACE ('CPH2B2' AS plant) FROM q WHERE werk = 'C6' AND anlbgr3 LIKE '%K'),
pv AS (SELECT plant, werk, spj, kanr,
              max(mdatumzeit) FILTER (WHERE status0 = 'R100') AS r1_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'R500') AS zp5_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'L000') AS l000_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'L100') AS l100_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'L500') AS zp5a_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'L800') AS l800_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'M100') AS m1_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'Z700') AS zp7_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'M7X0') AS m7x0_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'Z900') AS zp8_time,
              max(mdatumzeit) FILTER (WHERE status0 = 'V900') AS v900_time, bool_or(status0 = 'V900') AS shipped
       FROM e WHERE status0 IN ('R100','R500','L000','L100','L500','L800','M100','Z700','M7X0','Z900','V900')
       GROUP BY ALL),
drop_ AS (SELECT 'CPH1' AS plant, werk, spj, kanr FROM pv WHERE plant = 'CPH2'
          UNION SELECT 'CPH2B2', werk, spj, kanr FROM pv WHERE plant = 'CPH2B1'),
sch AS (SELECT factory, start_time, end_time FROM plant_schedule
        QUALIFY row_number() OVER (PARTITION BY factory ORDER BY start_date DESC, end_date DESC, start_time DESC) = 1),
wip AS (SELECT pv.werk, pv.spj, pv.kanr, pv.plant, sch.start_time, sch.end_time, r1_time, zp5_time, l000_time,
               CASE WHEN pv.plant = 'CPH1' THEN NULL ELSE l100_time END AS l100_time, zp5a_time, l800_time, m1_time,
               zp7_time, CASE WHEN pv.plant IN ('CPA3','CPY') THEN NULL ELSE m7x0_time END AS m7x0_time,
               zp8_time, v900_time
        FROM pv LEFT JOIN sch ON sch.factory = pv.plant
        WHERE NOT shipped AND (pv.plant, pv.werk, pv.spj, pv.kanr) NOT IN (SELECT * FROM drop_)),
r AS (SELECT werk, spj, kanr, result_name, msr_value_id, unit, capture_time, CAST(trim(value) AS DOUBLE) AS x
      FROM (SELECT DISTINCT * FROM test_measurements) WHERE regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?')),
k AS (SELECT werk, result_name, msr_value_id, unit, avg(x) AS c, stddev_samp(x) AS s FROM r
      WHERE capture_time < DATE '2025-01-01' GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT r.werk, r.result_name, r.msr_value_id, r.unit, CAST(capture_time AS DATE) AS day, count(*) AS readings,
             count(*) FILTER (WHERE x < c - 3 * s - 1e-9 OR x > c + 3 * s + 1e-9) AS outside
      FROM r JOIN k ON r.werk = k.werk AND r.result_name = k.result_name AND r.msr_value_id = k.msr_value_id
                   AND r.unit IS NOT DISTINCT FROM k.unit
      WHERE capture_time >= DATE '2025-01-01' GROUP BY ALL),
f AS (SELECT werk, spj, kanr, result_name, msr_value_id, unit, max(capture_time) AS last_reading FROM r GROUP BY ALL)
SELECT f.*, readings, outside
FROM f JOIN d ON f.werk = d.werk AND f.result_name = d.result_name AND f.msr_value_id = d.msr_value_id
             AND f.unit IS NOT DISTINCT FROM d.unit AND CAST(last_reading AS DATE) = day
WHERE outside > 0 AND (f.werk, f.spj, f.kanr) IN (SELECT werk, spj, kanr FROM wip)
