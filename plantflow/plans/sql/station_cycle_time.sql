-- Spacing between distinct passage times per site, checkpoint and day.
WITH t AS (SELECT DISTINCT werk, status0, CAST(mdatumzeit AS DATE) AS cal_date, mdatumzeit
           FROM passages WHERE mdatumzeit IS NOT NULL),
g AS (SELECT *, (epoch_us(mdatumzeit) - epoch_us(lag(mdatumzeit) OVER (PARTITION BY werk, status0, cal_date ORDER BY mdatumzeit))) / 1e6 AS gap FROM t)
SELECT werk, status0, cal_date, count(*) AS passages, avg(gap) AS mean_gap_s, max(gap) AS max_gap_s
FROM g GROUP BY ALL
