-- Results with the measurements of the same tenth of a second.
SELECT r.werk, r.spj, r.kanr, r.result_name, r.capture_time, r.result_value_id,
       m.msr_value_id, m.value, m.unit, m.capture_time AS msr_time
FROM test_results r LEFT JOIN test_measurements m
  ON r.werk = m.werk AND r.spj = m.spj AND r.kanr = m.kanr AND r.result_name = m.result_name
 AND epoch_us(r.capture_time) // 100000 = epoch_us(m.capture_time) // 100000
