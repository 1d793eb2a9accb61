WITH steps AS (
    SELECT customer_key, order_no, load_ts, sum(extended_price) AS step
    FROM fact_sales GROUP BY customer_key, order_no, load_ts
), running AS (
    SELECT *, sum(step) OVER (PARTITION BY customer_key, order_no ORDER BY load_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM steps
)
SELECT customer_key, order_no, min(load_ts) AS alert_ts,
       CAST(arg_min(total, load_ts) AS DECIMAL(28,4)) AS total_at_alert
FROM running
WHERE total > 100000
GROUP BY customer_key, order_no
