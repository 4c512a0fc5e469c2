-- Dense position of every C6 M100 passage over sixty days.
SELECT werk, spj, kanr, knr1, mdatumzeit, dense_rank() OVER (ORDER BY mdatumzeit) AS car_num
FROM passages
WHERE werk = 'C6' AND status0 = 'M100' AND mdatumzeit >= TIMESTAMP '2024-12-03 00:00:00'
  AND mdatumzeit < TIMESTAMP '2025-02-01 00:00:00'
