SELECT d.dt, g.cat,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(s.qty_shipped) AS BIGINT) AS qty,
       CAST(sum(s.extended_price) AS DECIMAL(28,4)) AS sales
FROM fact_sales s
JOIN dim_fiscaldates d ON d.date_key = s.invoice_date_key
LEFT JOIN dim_productgroup g ON g.product_group_key = s.product_group_key
GROUP BY d.dt, g.cat
