-- Vehicles tested, failed and recovered per site, test and month.
WITH r AS (SELECT *, CAST(date_trunc('month', capture_time) AS DATE) AS month_start,
                  coalesce(CAST(result_value_id = '13' AS INTEGER), 0) AS f FROM test_results),
v AS (SELECT werk, result_name, month_start, spj, kanr, max(f) AS failed,
             arg_max_null(result_value_id, (capture_time, f)) AS last_value
      FROM r GROUP BY ALL)
SELECT werk, result_name, month_start, count(*) AS tested, CAST(sum(failed) AS BIGINT) AS failed,
       count(*) FILTER (WHERE failed = 1 AND last_value = '10') AS recovered,
       sum(failed) / count(*) AS fail_rate
FROM v GROUP BY ALL
