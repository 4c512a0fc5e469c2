-- Dated shift segments with timestamps, working hours and cleaned names.
WITH j AS (SELECT s.*, d.shopname, d.shiftdate FROM shift_segments s JOIN shift_days d USING (werk, shiftid)
           WHERE d.shiftdate >= DATE '2024-12-01'),
t AS (SELECT *, CAST(shiftdate AS TIMESTAMP) + CAST(starttime AS INTERVAL) AS st,
             CAST(shiftdate AS TIMESTAMP) + CAST(endtime AS INTERVAL)
               + CASE WHEN endtime <= starttime THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS en FROM j),
h AS (SELECT *, (epoch_us(en) - epoch_us(st)) / 3.6e9 AS hrs FROM t)
SELECT werk, shiftid,
       CASE WHEN plantcode = 'PFH2' AND shopname = 'PFHB' THEN 'CPH1'
            ELSE CASE plantcode WHEN 'PFM' THEN 'CPM' WHEN 'PFA2' THEN 'CPA2' WHEN 'PFA3' THEN 'CPA3' WHEN 'PFH1' THEN 'CPH1'
                                WHEN 'PFH2' THEN 'CPH2' WHEN 'PFY' THEN 'CPY' WHEN 'PFN' THEN 'CPN' WHEN 'PFC' THEN 'CPC' END END AS plant,
       CASE WHEN plantcode = 'PFH1' OR (plantcode = 'PFH2' AND shopname = 'PFHB') THEN 'PFH1'
            WHEN plantcode = 'PFH2' THEN 'PFH2'
            WHEN shopname IN ('PFA3A1', 'PFA3B1') THEN 'PFA3 L1' WHEN shopname IN ('PFA3A2', 'PFA3B2') THEN 'PFA3 L2'
            ELSE plantcode END AS factory,
       plantcode, shopname,
       CASE WHEN substring(shopname, 4, 1) IN ('A','B','P') THEN substring(shopname, 4, 1)
            WHEN substring(shopname, 5, 1) IN ('A','B','P') THEN substring(shopname, 5, 1) END AS shopname_t,
       seqno, starttime, endtime, round(CASE WHEN hrs > 4 THEN hrs - 0.5 ELSE hrs END, 2) AS workinghours,
       st AS start_time, en AS end_time, shiftname,
       regexp_replace(substring(shiftname, 1, 1) || regexp_replace(substring(shiftname, 2), '[=ABCLT]', '', 'g'), '[*/~&@#]', '', 'g') AS shiftname_new,
       isneedbreak, shiftdate
FROM h
