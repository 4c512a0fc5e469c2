-- Latest scan per vehicle and module when it leaves the module open.
SELECT werk, spj, kanr, module, meldekz, station_ts
FROM part_scans WHERE station_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY werk, spj, kanr, module
                           ORDER BY station_ts DESC, meldekz DESC NULLS LAST) = 1
    AND meldekz IS NOT NULL AND meldekz NOT IN ('HV','AV','HA')
