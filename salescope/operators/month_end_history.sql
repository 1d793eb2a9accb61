WITH months AS (
    SELECT date_fiscal_yyyymm AS fiscal_month, date_fiscal_yyyy::INT AS y, right(date_fiscal_yyyymm, 2)::INT AS m, max(dt) AS last_day
    FROM dim_fiscaldates GROUP BY ALL
), closed AS (
    SELECT * FROM months WHERE last_day < (SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1)
), counted AS (
    SELECT c.ship_to_id, d.date_fiscal_yyyy::INT AS y, right(d.date_fiscal_yyyymm, 2)::INT AS m, s.load_ts::DATE AS loaded, s.extended_price AS sales
    FROM fact_sales s JOIN dim_fiscaldates d ON d.date_key = s.invoice_date_key
    JOIN dim_customer c ON c.customer_key = s.customer_key AND c.legacy_customer IN (SELECT customer FROM customer_list)
)
SELECT ship_to_id, fiscal_month,
       coalesce(sum(sales) FILTER (l.y = k.y AND l.m = k.m), 0)::DECIMAL(28, 4) AS mtd,
       coalesce(sum(sales) FILTER (l.y < k.y AND l.m = k.m), 0)::DECIMAL(28, 4) AS mtd_py,
       coalesce(sum(sales) FILTER (l.y = k.y), 0)::DECIMAL(28, 4) AS ytd,
       coalesce(sum(sales) FILTER (l.y < k.y), 0)::DECIMAL(28, 4) AS ytd_py,
       coalesce(sum(sales) FILTER (l.y = k.y AND loaded <= last_day + 7), 0)::DECIMAL(28, 4) AS ytd_at_close
FROM counted l JOIN closed k ON l.y IN (k.y, k.y - 1) AND l.m <= k.m
GROUP BY ship_to_id, fiscal_month
