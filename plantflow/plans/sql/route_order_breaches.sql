-- Consecutive passages that run backwards along the standard route.
WITH r AS (SELECT * FROM (VALUES ('R100',1),('R500',2),('R700',3),('L000',4),('L100',5),('L500',6),('L800',7),
                                 ('M100',8),('M7X0',9),('Z700',10),('Z900',11),('V900',12)) t(status0, ix)),
p AS (SELECT DISTINCT werk, spj, kanr, status0, mdatumzeit FROM passages WHERE mdatumzeit IS NOT NULL),
q AS (SELECT p.*, r.ix,
             lag(p.status0) OVER w AS from_status, lag(p.mdatumzeit) OVER w AS from_time, lag(r.ix) OVER w AS from_ix
      FROM p JOIN r USING (status0)
      WINDOW w AS (PARTITION BY werk, spj, kanr ORDER BY mdatumzeit, status0))
SELECT DISTINCT werk, spj, kanr, from_status, status0 AS to_status, from_time, mdatumzeit AS to_time
FROM q WHERE from_ix IS NOT NULL AND ix < from_ix
