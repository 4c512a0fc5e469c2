-- Hours that vehicles in progress still need, by the median of earlier vehicles.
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
m AS (SELECT werk, spj, kanr, plant, unnest([
        {'t': r1_time, 'i': 0, 'm': 'r1'}, {'t': zp5_time, 'i': 1, 'm': 'zp5'}, {'t': l000_time, 'i': 2, 'm': 'l000'},
        {'t': l100_time, 'i': 3, 'm': 'l100'}, {'t': zp5a_time, 'i': 4, 'm': 'zp5a'}, {'t': l800_time, 'i': 5, 'm': 'l800'},
        {'t': m1_time, 'i': 6, 'm': 'm1'}, {'t': zp7_time, 'i': 7, 'm': 'zp7'}, {'t': m7x0_time, 'i': 8, 'm': 'm7x0'},
        {'t': zp8_time, 'i': 9, 'm': 'zp8'}, {'t': v900_time, 'i': 10, 'm': 'v900'}]) AS c FROM wip),
b AS (SELECT werk, spj, kanr, plant, arg_max(c.m, (c.t, c.i)) FILTER (WHERE c.t IS NOT NULL) AS last_milestone,
             max(c.t) AS last_time FROM m GROUP BY ALL),
names AS (SELECT * FROM (VALUES ('R100', 'r1'), ('R500', 'zp5'), ('L000', 'l000'), ('L100', 'l100'), ('L500', 'zp5a'),
                                ('L800', 'l800'), ('M100', 'm1'), ('Z700', 'zp7'), ('M7X0', 'm7x0')) AS v(status0, last_milestone)),
z AS (SELECT plant, werk, spj, kanr, min(mdatumzeit) AS z FROM e WHERE status0 = 'Z900' GROUP BY ALL),
h AS (SELECT plant, werk, spj, kanr, last_milestone, (epoch_us(z) - epoch_us(max(mdatumzeit))) / 3.6e9 AS hours
      FROM e JOIN z USING (plant, werk, spj, kanr) JOIN names USING (status0) WHERE mdatumzeit < z GROUP BY plant, werk, spj, kanr, last_milestone, z),
t AS (SELECT plant, last_milestone, count(*) AS finished, median(hours) AS typical_hours FROM h GROUP BY ALL),
a AS (SELECT *, (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(last_time)) / 3.6e9 AS age_hours FROM b)
SELECT werk, spj, kanr, plant, last_milestone, age_hours, coalesce(finished, 0) AS finished, typical_hours,
       typical_hours - age_hours AS remaining_hours
FROM a LEFT JOIN t USING (plant, last_milestone) WHERE last_milestone IN (SELECT last_milestone FROM names)
