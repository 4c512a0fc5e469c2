-- Valid passages without an order, per site, day and checkpoint.
SELECT werk, CAST(mdatumzeit AS DATE) AS cal_date, status0, count(*) AS orphans,
       count(DISTINCT (werk, spj, kanr)) AS vehicles
FROM passages p
WHERE knr1 IS NOT NULL AND substring(knr1, 3, 1) <> '9' AND NOT EXISTS (SELECT 1 FROM vehicle_orders o
                             WHERE o.werk = p.werk AND o.spj = p.spj AND o.knr = p.knr1)
GROUP BY ALL
