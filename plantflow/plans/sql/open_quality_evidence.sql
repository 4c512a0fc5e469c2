-- Vehicles with open quality evidence and the sources reporting it.
WITH res AS (SELECT werk, spj, kanr FROM test_results WHERE capture_time >= TIMESTAMP '2024-12-18 00:00:00'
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
             UNION SELECT DISTINCT werk, spj, kanr, 'defect' FROM dfc)
SELECT * FROM evidence
