-- Series name and brand per distinct order.
WITH m AS (SELECT code_6, arg_min(modell, modell) AS series_name, arg_min(brand, modell) AS brand
           FROM (SELECT DISTINCT code_6, modell, brand FROM model_catalog
                 QUALIFY row_number() OVER (PARTITION BY code_6 ORDER BY modell, brand NULLS FIRST) = 1)
           GROUP BY code_6),
o AS (SELECT DISTINCT werk, spj, knr, trim(modell) AS code_6 FROM vehicle_orders)
SELECT o.werk, o.spj, o.knr, o.code_6, coalesce(m.series_name, 'OTHERS') AS series_name, m.brand
FROM o LEFT JOIN m ON o.code_6 = m.code_6
