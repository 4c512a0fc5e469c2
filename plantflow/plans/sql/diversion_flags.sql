-- Diversion flag of Z900 passages and final-inspection rows that count.
WITH v AS (SELECT * FROM passages WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9'),
d AS (SELECT DISTINCT werk, spj, kanr FROM v WHERE status0 IN ('Z897','Z898','Z89X')),
f AS (SELECT v.werk, v.spj, v.kanr, v.status0, v.mdatumzeit, CASE status0 WHEN 'R500' THEN 'ZP5' WHEN 'L500' THEN 'ZP5A' WHEN 'M100' THEN 'M01' WHEN 'Z700' THEN 'ZP7' WHEN 'Z897' THEN 'Z89X' WHEN 'Z898' THEN 'Z89X' WHEN 'Z89X' THEN 'Z89X' WHEN 'Z900' THEN 'ZP8' WHEN 'V900' THEN 'V900' END AS status0_t,
             CASE WHEN v.status0 = 'Z900' AND d.kanr IS NOT NULL THEN 0 ELSE 1 END AS z89x_flag
      FROM v LEFT JOIN d USING (werk, spj, kanr))
SELECT werk, spj, kanr, status0, mdatumzeit, status0_t, CAST(z89x_flag AS INTEGER) AS z89x_flag,
       CAST(CASE WHEN z89x_flag = 1 AND status0_t IN ('ZP8','Z89X') THEN 1 ELSE 0 END AS INTEGER) AS is_zp8
FROM f
