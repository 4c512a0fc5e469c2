-- Recent defects with their five labels decoded.
WITH t AS (SELECT DISTINCT werk, type, id, text_ascii FROM quality_texts WHERE lang_id = 'zh'),
pos AS (SELECT werk, id, text_ascii FROM quality_texts WHERE type = 'POS'),
d AS (SELECT * FROM defects WHERE defect_ts >= TIMESTAMP '2024-12-01 00:00:00' AND defect_ts < TIMESTAMP '2025-02-01 00:00:00')
SELECT d.werk, d.spj, d.kanr, d.defect_ts, d.defectstate, d.defectclose_ts, d.coordinate_x, d.coordinate_y,
       d.eqs_reading_open, d.eqs_reading_close, mg.text_ascii AS maingroup_text, ty.text_ascii AS type_text,
       lo.text_ascii AS loc_text, lp.text_ascii AS locpos_text, po.text_ascii AS pos_text,
       CAST(d.defect_ts AS DATE) AS cal_date
FROM d
LEFT JOIN t mg ON mg.werk = d.werk AND mg.type = 'MAINGROUP' AND mg.id = d.supergroup_id
LEFT JOIN t ty ON ty.werk = d.werk AND ty.type = 'DEFTYPE' AND ty.id = d.type_id
LEFT JOIN t lo ON lo.werk = d.werk AND lo.type = 'LOC' AND lo.id = d.loc_id
LEFT JOIN t lp ON lp.werk = d.werk AND lp.type = 'LOCPOS' AND lp.id = d.locpos_id
LEFT JOIN pos po ON po.werk = d.werk AND po.id = d.pos_id
