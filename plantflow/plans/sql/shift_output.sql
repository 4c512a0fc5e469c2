-- Vehicles and passages completed in each dated shift segment.
WITH seg AS (SELECT DISTINCT * FROM (
        SELECT CASE WHEN plantcode = 'PFH2' AND shopname = 'PFHB' THEN 'CPH1'
                    ELSE CASE plantcode WHEN 'PFM' THEN 'CPM' WHEN 'PFA2' THEN 'CPA2' WHEN 'PFA3' THEN 'CPA3' WHEN 'PFH1' THEN 'CPH1'
                                        WHEN 'PFH2' THEN 'CPH2' WHEN 'PFY' THEN 'CPY' WHEN 'PFN' THEN 'CPN' WHEN 'PFC' THEN 'CPC' END END AS plant,
               shopname, shiftid, seqno, shiftdate,
               CASE WHEN substring(shopname, 4, 1) IN ('A','B','P') THEN substring(shopname, 4, 1)
                    WHEN substring(shopname, 5, 1) IN ('A','B','P') THEN substring(shopname, 5, 1) END AS shop,
               CAST(shiftdate AS TIMESTAMP) + CAST(starttime AS INTERVAL) AS start_time,
               CAST(shiftdate AS TIMESTAMP) + CAST(endtime AS INTERVAL)
                 + CASE WHEN endtime <= starttime THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS end_time,
               starttime, endtime
        FROM shift_segments JOIN shift_days USING (werk, shiftid) WHERE shiftdate >= DATE '2024-12-01')),
s2 AS (SELECT *, round(CASE WHEN (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 > 4
                            THEN (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 - 0.5
                            ELSE (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 END, 2) AS wh FROM seg),
p AS (SELECT *, CASE WHEN werk = 'CS' THEN 'CPC' WHEN werk = 'C6' AND anlbgr3 LIKE '%H' THEN 'CPH1' WHEN werk = 'C6' AND (anlbgr3 LIKE '%J' OR anlbgr3 LIKE '%K') THEN 'CPH2' WHEN werk = 'C2' THEN 'CPN' WHEN werk = 'C5' AND werk0 = 'C5' THEN 'CPY' WHEN werk = '78' AND fanlage2 LIKE '%CP2%' THEN 'CPA2' WHEN werk = '78' AND fanlage2 LIKE '%CP3%' THEN 'CPA3' WHEN werk = '78' AND fanlage2 LIKE '%MEB%' THEN 'CPM' END AS plant, CASE status0 WHEN 'M100' THEN 'A' WHEN 'R100' THEN 'B' WHEN 'L100' THEN 'P' END AS shop
      FROM passages WHERE mdatumzeit IS NOT NULL),
hits AS (SELECT s2.plant, s2.shopname, s2.shiftid, s2.seqno, s2.shiftdate, p.werk, p.spj, p.kanr
         FROM s2 JOIN p ON p.plant = s2.plant AND p.shop = s2.shop
          AND p.mdatumzeit >= s2.start_time AND p.mdatumzeit < s2.end_time),
c AS (SELECT plant, shopname, shiftid, seqno, shiftdate, count(DISTINCT (werk, spj, kanr)) AS vehicles, count(*) AS passages
      FROM hits GROUP BY ALL)
SELECT s2.plant, s2.shopname, s2.shiftid, s2.seqno, s2.shiftdate, s2.start_time, s2.end_time,
       coalesce(c.vehicles, 0) AS vehicles, coalesce(c.passages, 0) AS passages,
       CASE WHEN s2.wh > 0 THEN coalesce(c.passages, 0) / s2.wh END AS per_hour
FROM s2 LEFT JOIN c ON c.plant IS NOT DISTINCT FROM s2.plant AND c.shopname = s2.shopname AND c.shiftid = s2.shiftid
     AND c.seqno = s2.seqno AND c.shiftdate = s2.shiftdate
