-- Seven-day C5 result fact from raw tables with a 300-minute day offset.
WITH r AS (SELECT * FROM test_results WHERE werk = 'C5' AND capture_time >= TIMESTAMP '2025-01-25 00:00:00'
           AND capture_time < TIMESTAMP '2025-02-01 00:00:00'),
t AS (SELECT werk, id, text_ascii FROM quality_texts WHERE werk = 'C5' AND lang_id = 'zh')
SELECT DISTINCT r.werk, r.spj, r.kanr, 'CPY' AS plant, r.capture_time,
       CAST(r.capture_time - INTERVAL 300 MINUTE AS DATE) AS plant_date, CAST(r.capture_time AS DATE) AS cal_date,
       r.result_name, r.result_value_id, r.geraetename, r.user_id, m.value, m.unit, m.msr_value_id, t.text_ascii
FROM r LEFT JOIN test_measurements m ON m.werk = r.werk AND m.spj = r.spj AND m.kanr = r.kanr
     AND m.result_name = r.result_name AND epoch_us(m.capture_time) // 100000 = epoch_us(r.capture_time) // 100000
LEFT JOIN t ON t.werk = r.werk AND t.id = r.result_name
