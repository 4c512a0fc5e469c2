-- ZP7 verdict of the first daily Z700 from open evidence.
WITH p0 AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
passage_rows AS (SELECT x.*, CASE WHEN strftime(x.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(x.mdatumzeit AS DATE) ELSE CAST(x.mdatumzeit AS DATE) - 1 END AS plant_date FROM p0 x LEFT JOIN plant_schedule s
                   ON s.factory = x.plant AND CAST(x.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
                 WHERE x.plant IS NOT NULL), res AS (SELECT werk, spj, kanr FROM test_results WHERE capture_time >= TIMESTAMP '2024-12-18 00:00:00'
              GROUP BY werk, spj, kanr, result_name
              HAVING arg_max(CAST(coalesce(result_value_id = '13', false) AS INTEGER), (capture_time, CAST(coalesce(result_value_id = '13', false) AS INTEGER))) = 1),
chk AS (SELECT werk, spj, kanr FROM vehicle_checks WHERE capture_time >= TIMESTAMP '2024-12-18 00:00:00'
        GROUP BY werk, spj, kanr, check_name
        HAVING arg_max(CAST(coalesce(check_value_id = '4', false) AS INTEGER), (capture_time, CAST(coalesce(check_value_id = '4', false) AS INTEGER))) = 1),
scn AS (SELECT werk, spj, kanr FROM part_scans WHERE station_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, module ORDER BY station_ts DESC, meldekz DESC NULLS LAST) = 1
            AND meldekz IS NOT NULL AND meldekz NOT IN ('HV','AV','HA')),
dfc AS (SELECT werk, spj, kanr FROM defects WHERE defect_ts >= TIMESTAMP '2024-12-18 00:00:00'
        AND (geraetename_nio IN ('QS1','QS2','QS3') OR geraetename_io IN ('QS1','QS2','QS3'))),
evidence AS (SELECT DISTINCT werk, spj, kanr, 'result' AS source FROM res
             UNION SELECT DISTINCT werk, spj, kanr, 'check' FROM chk
             UNION SELECT DISTINCT werk, spj, kanr, 'scan' FROM scn
             UNION SELECT DISTINCT werk, spj, kanr, 'defect' FROM dfc),
t AS (SELECT * FROM passage_rows WHERE plant IN ('CPM','CPH2','CPC','CPY') AND status0 = 'Z700'
        AND plant_date >= DATE '2025-01-30'
      QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, plant_date ORDER BY mdatumzeit, plant) = 1),
b AS (SELECT DISTINCT werk, spj, kanr FROM evidence)
SELECT plant, 'ZP7' AS checkpoint, werk, spj, kanr, mdatumzeit AS capture_time, plant_date,
       CAST(CASE WHEN (werk, spj, kanr) IN (SELECT * FROM b) THEN 1 ELSE 0 END AS INTEGER) AS bhg,
       CAST(CASE WHEN (werk, spj, kanr) IN (SELECT * FROM b) THEN 0 ELSE 1 END AS INTEGER) AS hg,
       CAST(1 AS INTEGER) AS zs
FROM t
