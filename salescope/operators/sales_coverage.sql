-- uses: periods
SELECT c.ship_to_id,
       CASE WHEN d.date_key IS NULL THEN 'no_day' WHEN p.date_key IS NULL THEN 'other_period'
            WHEN c.customer_key IS NULL THEN 'no_customer'
            WHEN c.legacy_customer IS NULL OR c.legacy_customer NOT IN (SELECT customer FROM customer_list) THEN 'not_listed'
            ELSE 'reported' END AS outcome,
       count(*) AS lines, sum(s.extended_price)::DECIMAL(28, 4) AS sales
FROM fact_sales s
LEFT JOIN dim_fiscaldates d ON d.date_key = s.invoice_date_key
LEFT JOIN periods p ON p.date_key = s.invoice_date_key
LEFT JOIN dim_customer c ON c.customer_key = s.customer_key
GROUP BY ALL
