-- Filling counters from first daily Z700 and first failures on filling devices.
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
                  ON s.factory = x.anchor_plant AND CAST(x.capture_time AS DATE) BETWEEN s.start_date AND s.end_date), p0 AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant FROM passages WHERE mdatumzeit IS NOT NULL),
passage_rows AS (SELECT x.*, CASE WHEN strftime(x.mdatumzeit, '%H:%M:%S') >= s.start_time THEN CAST(x.mdatumzeit AS DATE) ELSE CAST(x.mdatumzeit AS DATE) - 1 END AS plant_date FROM p0 x LEFT JOIN plant_schedule s
                   ON s.factory = x.plant AND CAST(x.mdatumzeit AS DATE) BETWEEN s.start_date AND s.end_date
                 WHERE x.plant IS NOT NULL),
t AS (SELECT * FROM passage_rows WHERE status0 = 'Z700'
      QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, plant_date ORDER BY mdatumzeit, plant) = 1),
z AS (SELECT DISTINCT werk, spj, kanr FROM passages WHERE status0 = 'Z700'),
ft AS (SELECT * FROM result_rows WHERE result_value_id IN ('10','13') AND contains(geraetename, 'FL')
       QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, result_name ORDER BY capture_time,
               CASE WHEN result_value_id = '13' THEN 0 ELSE 1 END, plant NULLS FIRST, plant_date NULLS FIRST) = 1),
ff AS (SELECT * FROM ft WHERE result_value_id = '13' AND (werk, spj, kanr) IN (SELECT * FROM z)
       QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, plant_date ORDER BY capture_time, plant NULLS FIRST, result_name) = 1)
SELECT plant, 'Filling' AS checkpoint, werk, spj, kanr, mdatumzeit AS capture_time, plant_date,
       CAST(0 AS INTEGER) AS bhg, CAST(1 AS INTEGER) AS hg, CAST(1 AS INTEGER) AS zs FROM t
UNION ALL
SELECT plant, 'Filling', werk, spj, kanr, capture_time, plant_date, 1, -1, 0 FROM ff
