-- Orders with any spacing option, one flag per option.
SELECT DISTINCT werk, spj, knr,
       CASE WHEN contains(pnrstring, '1X1') THEN '1X1' END AS opt_1x1,
       CASE WHEN contains(pnrstring, '3FA') THEN '3FA' END AS opt_3fa,
       CASE WHEN contains(pnrstring, '8IV') THEN '8IV' END AS opt_8iv
FROM vehicle_orders
WHERE contains(pnrstring, '1X1') OR contains(pnrstring, '3FA') OR contains(pnrstring, '8IV')
