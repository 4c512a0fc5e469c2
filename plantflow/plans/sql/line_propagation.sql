-- CPA3 assembly-shop passages with every line of the vehicle's M100 stations.
WITH c AS (SELECT * FROM passages WHERE werk = '78' AND fanlage2 LIKE '%CP3%'),
l AS (SELECT DISTINCT werk, spj, kanr,
             CASE anlbgr3 WHEN 'IM11' THEN 'PFA3 L1' WHEN 'IM12' THEN 'PFA3 L2' END AS factory
      FROM c WHERE status0 = 'M100' AND anlbgr3 IN ('IM11','IM12'))
SELECT c.werk, c.spj, c.kanr, c.status0, c.mdatumzeit, l.factory
FROM c JOIN l USING (werk, spj, kanr)
WHERE c.status0 IN ('M000','M100','Z700','Z900','V900','Z897','Z898','Z89X')
