-- Highest-priority transfer option per order.
SELECT DISTINCT werk, spj, knr,
       CASE WHEN werk = '78' THEN
              CASE WHEN contains(pnrstring, 'SE2') THEN 'SE2' WHEN contains(pnrstring, 'SV3') THEN 'SV3'
                   WHEN contains(pnrstring, 'SE3') THEN 'SE3' WHEN contains(pnrstring, 'SV6') THEN 'SV6' END
            WHEN werk = 'C2' THEN
              CASE WHEN contains(pnrstring, 'SE1') THEN 'SE1' WHEN contains(pnrstring, 'SE3') THEN 'SE3' END
       END AS transfer_code
FROM vehicle_orders
