SELECT cy_days, py_days,
       CASE WHEN cy_days = 1 THEN cy_max END AS cy_asof,
       CASE WHEN py_days = 1 THEN py_max END AS py_asof,
       (cy_days = 1 AND py_days = 1) AS valid
FROM (
    SELECT count(*) FILTER (WHERE daily_flag = 1) AS cy_days,
           count(*) FILTER (WHERE daily_flag = -1) AS py_days,
           max(date_id) FILTER (WHERE daily_flag = 1) AS cy_max,
           max(date_id) FILTER (WHERE daily_flag = -1) AS py_max
    FROM dim_fiscaldates
) t
