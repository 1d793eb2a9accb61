WITH quote_lines AS (
  SELECT DISTINCT * FROM fact_orders WHERE quote_flag = 'Y' AND project_quote_flag = '0'
), states AS (
  SELECT c.ship_to_id, q.order_no, q.qty_ordered, d.dt,
         q.order_no IN (SELECT order_no FROM fact_sales) AS invoiced
  FROM quote_lines q
  JOIN dim_customer c ON c.customer_key = q.customer_key
  LEFT JOIN dim_fiscaldates d ON d.date_key = q.order_date_key
)
SELECT ship_to_id, count(DISTINCT order_no) AS quotes,
       count(DISTINCT order_no) FILTER (invoiced) AS invoiced,
       CAST(coalesce(sum(qty_ordered) FILTER (NOT invoiced), 0) AS decimal(28,2)) AS open_qty,
       max(dt) FILTER (NOT invoiced) AS last_open_dt
FROM states GROUP BY ship_to_id
