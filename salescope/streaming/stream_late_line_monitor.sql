SELECT CAST(s.load_ts AS DATE) AS load_day,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE d.dt IS NOT NULL
                              AND date_diff('day', d.dt, CAST(s.load_ts AS DATE)) > 7) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE d.dt IS NULL) AS BIGINT) AS unmatched_date
FROM fact_sales s
LEFT JOIN dim_fiscaldates d ON d.date_key = s.invoice_date_key
GROUP BY CAST(s.load_ts AS DATE)
