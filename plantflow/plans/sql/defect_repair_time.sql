-- Closed defects per site, type and month with hours to close.
SELECT werk, type_id, CAST(date_trunc('month', defect_ts) AS DATE) AS month_start, count(*) AS closed,
       avg(epoch_us(defectclose_ts) - epoch_us(defect_ts)) / 3.6e9 AS mean_hours,
       max(epoch_us(defectclose_ts) - epoch_us(defect_ts)) / 3.6e9 AS max_hours
FROM defects
WHERE defectstate = '2' AND defectclose_ts IS NOT NULL AND defectclose_ts >= defect_ts
GROUP BY ALL
