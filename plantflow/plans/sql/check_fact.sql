-- Checks joined to every A700 anchor of their vehicle, with label, plant and production day.
WITH a AS (SELECT werk, spj, kanr, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS anchor_plant FROM passages
           WHERE status0 = 'A700' AND knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9'),
t AS (SELECT werk, id, text_ascii FROM quality_texts WHERE type = 'CHECK' AND lang_id = 'zh'),
c AS (SELECT c.*, a.anchor_plant, t.text_ascii AS t_check_name
      FROM vehicle_checks c JOIN a USING (werk, spj, kanr)
      LEFT JOIN t ON t.werk = c.werk AND t.id = c.check_name)
SELECT c.werk, c.spj, c.kanr, CASE WHEN c.anchor_plant = 'CPH1' THEN 'CPH2' ELSE c.anchor_plant END AS plant,
       c.check_name, c.capture_time,
       CASE WHEN strftime(c.capture_time, '%H:%M:%S') >= s.start_time THEN CAST(c.capture_time AS DATE)
            ELSE CAST(c.capture_time AS DATE) - 1 END AS plant_date,
       CAST(c.capture_time AS DATE) AS cal_date, c.t_check_name, c.check_value_id, c.geraetename,
       c.user_id, c.kanr_mdatumzeit, c.lastcheck
FROM c LEFT JOIN plant_schedule s
  ON s.factory = c.anchor_plant AND CAST(c.capture_time AS DATE) BETWEEN s.start_date AND s.end_date
