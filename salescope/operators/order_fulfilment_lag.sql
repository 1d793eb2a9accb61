WITH o AS (
    SELECT f.order_no, min(d.dt) AS order_dt
    FROM fact_orders f JOIN dim_fiscaldates d ON d.date_key = f.order_date_key
    GROUP BY f.order_no
), s AS (
    SELECT f.order_no, min(d.dt) AS first_invoice_dt
    FROM fact_sales f JOIN dim_fiscaldates d ON d.date_key = f.invoice_date_key
    GROUP BY f.order_no
)
SELECT o.order_no, o.order_dt, s.first_invoice_dt,
       CAST(date_diff('day', o.order_dt, s.first_invoice_dt) AS INTEGER) AS lag_days
FROM o JOIN s ON s.order_no = o.order_no
