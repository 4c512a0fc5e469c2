-- Thirty-day C5 check fact from raw tables with a 300-minute day offset.
WITH c AS (SELECT * FROM vehicle_checks WHERE werk = 'C5' AND capture_time >= TIMESTAMP '2025-01-02 00:00:00'
           AND capture_time < TIMESTAMP '2025-02-01 00:00:00'),
t AS (SELECT werk, id, text_ascii FROM quality_texts WHERE werk = 'C5' AND type = 'CHECK' AND lang_id = 'zh')
SELECT c.werk, c.spj, c.kanr, 'CPY' AS plant, c.check_name, c.capture_time,
       CAST(c.capture_time - INTERVAL 300 MINUTE AS DATE) AS plant_date, CAST(c.capture_time AS DATE) AS cal_date,
       t.text_ascii AS t_check_name, c.check_value_id, c.geraetename, c.user_id, c.lastcheck
FROM c LEFT JOIN t ON t.werk = c.werk AND t.id = c.check_name
