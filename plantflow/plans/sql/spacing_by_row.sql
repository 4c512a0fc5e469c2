-- CPA3 positions of constrained vehicles and the gap to the rule's previous one.
WITH o AS (SELECT DISTINCT werk, spj, knr, modell, pnrstring FROM vehicle_orders),
p AS (SELECT p.werk, p.spj, p.knr1 AS knr, p.kanr, p.mdatumzeit, o.modell, o.pnrstring
      FROM passages p JOIN o ON o.werk = p.werk AND o.spj = p.spj AND o.knr = p.knr1
      WHERE p.werk = '78' AND p.fanlage2 LIKE '%CP3%' AND p.status0 = 'M100'
        AND p.mdatumzeit >= TIMESTAMP '2024-12-03 00:00:00' AND p.mdatumzeit < TIMESTAMP '2025-02-01 00:00:00'),
m AS (SELECT 'gap2' AS description, * FROM p WHERE trim(modell) IN ('BA12C4','BA12C5')
      UNION ALL SELECT 'gap5', * FROM p WHERE trim(modell) IN ('BE44M1','BE44M2')
      UNION ALL SELECT 'gap1', * FROM p WHERE trim(modell) IN ('CA11U1')
      UNION ALL SELECT '1X1', * FROM p WHERE contains(pnrstring, '1X1')),
n AS (SELECT *, row_number() OVER (ORDER BY mdatumzeit, spj, knr, description, kanr) AS car_num FROM m)
SELECT description, werk, spj, knr, modell, mdatumzeit, car_num,
       coalesce(lag(car_num) OVER (PARTITION BY description ORDER BY car_num), 0) AS last_car_num,
       car_num - coalesce(lag(car_num) OVER (PARTITION BY description ORDER BY car_num), 0) AS dif_num
FROM n
