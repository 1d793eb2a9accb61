SELECT c.ship_to_id, max(d.dt) AS last_purchased
FROM fact_sales s
LEFT JOIN dim_fiscaldates d ON s.invoice_date_key = d.date_key
LEFT JOIN dim_customer c ON s.customer_key = c.customer_key
GROUP BY c.ship_to_id
