-- Whole-history ALS verdict per vehicle.
WITH anchors AS (SELECT DISTINCT werk, spj, kanr, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS anchor_plant FROM passages
                WHERE status0 = 'A700' AND knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9'),
texts AS (SELECT werk, id, text_ascii FROM quality_texts WHERE lang_id = 'zh'),
joined AS (SELECT r.*, a.anchor_plant, m.msr_value_id, m.value, m.unit, t.text_ascii
           FROM test_results r JOIN anchors a USING (werk, spj, kanr)
           LEFT JOIN test_measurements m ON m.werk = r.werk AND m.spj = r.spj AND m.kanr = r.kanr
                AND m.result_name = r.result_name
                AND epoch_us(m.capture_time) // 100000 = epoch_us(r.capture_time) // 100000
           LEFT JOIN texts t ON t.werk = r.werk AND t.id = r.result_name),
result_rows AS (SELECT DISTINCT x.werk, x.spj, x.kanr,
                       CASE WHEN x.anchor_plant = 'CPH1' THEN 'CPH2' ELSE x.anchor_plant END AS plant,
                       x.capture_time, CASE WHEN strftime(x.capture_time, '%H:%M:%S') >= s.start_time THEN CAST(x.capture_time AS DATE) ELSE CAST(x.capture_time AS DATE) - 1 END AS plant_date, CAST(x.capture_time AS DATE) AS cal_date,
                       x.result_name, x.result_value_id, x.geraetename, x.user_id, x.value, x.unit,
                       x.msr_value_id, x.text_ascii
                FROM joined x LEFT JOIN plant_schedule s
                  ON s.factory = x.anchor_plant AND CAST(x.capture_time AS DATE) BETWEEN s.start_date AND s.end_date),
r AS (SELECT * FROM result_rows WHERE (result_name LIKE '%258' OR result_name LIKE '%259' OR result_name LIKE '%701' OR result_name LIKE '%2813')),
v AS (SELECT werk, spj, kanr, bool_or(result_value_id = '13') AS any_fail,
             bool_and(result_value_id = '10') FILTER (WHERE result_value_id IS NOT NULL) AS all_pass FROM r GROUP BY ALL),
c AS (SELECT r.*, v.any_fail FROM r JOIN v USING (werk, spj, kanr)
      WHERE (v.any_fail AND r.result_value_id = '13') OR (NOT v.any_fail AND v.all_pass AND r.result_value_id = '10')
      QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr ORDER BY capture_time, plant NULLS LAST,
                                 plant_date NULLS FIRST) = 1)
SELECT plant, 'ALS' AS checkpoint, werk, spj, kanr, capture_time, plant_date,
       CAST(CASE WHEN any_fail THEN 1 ELSE 0 END AS INTEGER) AS bhg,
       CAST(CASE WHEN any_fail THEN 0 ELSE 1 END AS INTEGER) AS hg, CAST(1 AS INTEGER) AS zs
FROM c WHERE plant IN ('CPM','CPH2','CPC','CPY')
