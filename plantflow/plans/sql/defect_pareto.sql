-- Ten most frequent defect types per site and month with labels and shares.
WITH lab AS (SELECT werk, id, min(text_ascii) AS type_text FROM quality_texts
             WHERE type = 'DEFTYPE' AND lang_id = 'zh' GROUP BY ALL),
c AS (SELECT werk, CAST(date_trunc('month', defect_ts) AS DATE) AS month_start, type_id, count(*) AS defects
      FROM defects GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY werk, month_start ORDER BY defects DESC, type_id NULLS LAST) AS INTEGER) AS type_rank,
             defects / sum(defects) OVER (PARTITION BY werk, month_start) AS share FROM c)
SELECT r.werk, r.month_start, r.type_id, lab.type_text, r.defects, r.type_rank, r.share
FROM r LEFT JOIN lab ON lab.werk = r.werk AND lab.id = r.type_id WHERE r.type_rank <= 10
