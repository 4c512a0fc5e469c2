-- Road and water first-pass yield per plant, plant day, gate and plant-clock slice.
WITH anchors AS (SELECT werk, spj, kanr, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS anchor_plant FROM passages
                WHERE status0 = 'A700' AND knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9'),
texts AS (SELECT werk, id, text_ascii FROM quality_texts WHERE type = 'CHECK' AND lang_id = 'zh'),
joined AS (SELECT c.*, a.anchor_plant, t.text_ascii AS t_check_name
           FROM vehicle_checks c JOIN anchors a USING (werk, spj, kanr)
           LEFT JOIN texts t ON t.werk = c.werk AND t.id = c.check_name),
check_rows AS (SELECT x.werk, x.spj, x.kanr, CASE WHEN x.anchor_plant = 'CPH1' THEN 'CPH2' ELSE x.anchor_plant END AS plant,
                      x.check_name, x.capture_time, CASE WHEN strftime(x.capture_time, '%H:%M:%S') >= s.start_time THEN CAST(x.capture_time AS DATE) ELSE CAST(x.capture_time AS DATE) - 1 END AS plant_date, s.start_time AS day_start,
                      x.check_value_id
               FROM joined x LEFT JOIN plant_schedule s
                 ON s.factory = x.anchor_plant AND CAST(x.capture_time AS DATE) BETWEEN s.start_date AND s.end_date),
g AS (SELECT *, CASE WHEN plant = 'CPM' AND check_name = 'CHK0101' THEN 'Road'
                     WHEN plant = 'CPH2' AND check_name = 'CHK0205' THEN 'Road'
                     WHEN plant = 'CPC' AND check_name = 'CHK0301' THEN 'Road'
                     WHEN plant = 'CPY' AND check_name = 'CHK0307' THEN 'Road'
                     WHEN plant = 'CPM' AND check_name = 'CHK0102' THEN 'Water'
                     WHEN plant = 'CPH2' AND check_name = 'CHK0210' THEN 'Water'
                     WHEN plant = 'CPC' AND check_name = 'CHK0307' THEN 'Water'
                     WHEN plant = 'CPY' AND check_name = 'CHK0412' THEN 'Water' END AS checkpoint
      FROM check_rows),
k AS (SELECT * FROM g WHERE checkpoint IS NOT NULL
        AND NOT ((plant = 'CPH2' OR (plant = 'CPC' AND checkpoint = 'Road'))
                 AND (check_value_id IS NULL OR check_value_id NOT IN ('2', '4')))),
f AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, plant_date, checkpoint
                                                  ORDER BY capture_time, check_value_id NULLS LAST, plant, day_start NULLS FIRST) = 1),
s AS (SELECT *, capture_time - to_minutes(CAST(substring(day_start, 1, 2) AS INTEGER) * 60
                                          + CAST(substring(day_start, 4, 2) AS INTEGER)) AS pc FROM f),
l AS (SELECT *, CASE WHEN day_start IS NOT NULL THEN
                  printf('%02d:%02d', ((hour(pc) * 60 + minute(pc)) // 2 + 1) * 2 // 60,
                                      ((hour(pc) * 60 + minute(pc)) // 2 + 1) * 2 % 60) END AS plant_time_slice,
             CASE WHEN check_value_id = '4' THEN 1 ELSE 0 END AS b,
             CASE WHEN check_value_id IS NOT NULL AND check_value_id <> '4' THEN 1 ELSE 0 END AS h,
             CASE WHEN check_value_id IS NOT NULL THEN 1 ELSE 0 END AS z FROM s)
SELECT plant, plant_date, checkpoint, plant_time_slice, CAST(sum(b) AS BIGINT) AS bhg, CAST(sum(h) AS BIGINT) AS hg,
       CAST(sum(z) AS BIGINT) AS zs, CASE WHEN sum(z) <> 0 THEN sum(h) / sum(z) END AS fpy
FROM l GROUP BY ALL
