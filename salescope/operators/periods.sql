-- Days of the current and prior fiscal year up to each year's as-of day.
SELECT d.date_key,
       d.date_id,
       CASE d.ytd_flag WHEN 1 THEN 'CY' WHEN -1 THEN 'PY' END AS fy,
       CASE d.mtd_flag WHEN 1 THEN 'CYFM' WHEN -1 THEN 'PYFM' END AS fm,
       d.date_fiscal_yyyy AS yyyy,
       right(d.date_fiscal_yyyymm, 2) AS mm
FROM dim_fiscaldates d
WHERE (d.ytd_flag = 1 AND d.date_id <= (SELECT max(date_id) FROM dim_fiscaldates WHERE daily_flag = 1))
   OR (d.ytd_flag = -1 AND d.date_id <= (SELECT max(date_id) FROM dim_fiscaldates WHERE daily_flag = -1))
