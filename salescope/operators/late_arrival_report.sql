SELECT d.date_fiscal_yyyymm AS fiscal_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date_diff('day', d.dt, CAST(s.load_ts AS DATE)) > 7) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(s.extended_price) FILTER (WHERE date_diff('day', d.dt, CAST(s.load_ts AS DATE)) > 7), 0) AS DECIMAL(28,4)) AS late_sales,
       CAST(max(date_diff('day', d.dt, CAST(s.load_ts AS DATE))) AS INTEGER) AS max_delay_days
FROM fact_sales s
JOIN dim_fiscaldates d ON d.date_key = s.invoice_date_key
GROUP BY d.date_fiscal_yyyymm
