-- Rows delivered more than once per site and day.
SELECT werk, mdatum, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT werk, mdatum, count(*) AS n FROM passages
      GROUP BY werk, spj, kanr, knr1, werk0, status0, fanlage2, anlbgr3, geraetename3, mdatum, mzeit, mdatumzeit)
GROUP BY werk, mdatum
