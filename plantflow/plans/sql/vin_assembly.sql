-- VIN of each distinct order.
SELECT DISTINCT werk, spj, knr, kanr0,
       fgstwelt || fgstspez || fgsttm || fgstpz || fgstmj || fgstwk || fgstlfd AS vin
FROM vehicle_orders
