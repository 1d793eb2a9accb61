-- uses: periods
WITH bought AS (
    SELECT c.ship_to_id, s.item_id, s.product_group_key, p.fy, d.dt, s.qty_shipped, s.extended_price
    FROM fact_sales s JOIN periods p ON p.date_key = s.invoice_date_key JOIN dim_fiscaldates d USING (date_key)
    JOIN dim_customer c ON c.customer_key = s.customer_key AND c.legacy_customer IN (SELECT customer FROM customer_list)
    JOIN dim_codes o ON o.code_key = s.carrier_key AND o.code_set = 'carrier' AND o.code IN ('NS', 'CC', 'QP')
), this_year AS (
    SELECT * FROM bought WHERE fy = 'CY'
)
SELECT ship_to_id, item_id, max(dt) AS last_bought, sum(qty_shipped)::BIGINT AS qty_py, sum(extended_price)::DECIMAL(28, 4) AS sales_py,
       ship_to_id IN (SELECT ship_to_id FROM this_year) AS buying,
       bool_or(EXISTS (SELECT 1 FROM this_year t WHERE t.ship_to_id = b.ship_to_id AND t.product_group_key = b.product_group_key)) AS switched
FROM bought b
WHERE fy = 'PY' AND NOT EXISTS (SELECT 1 FROM this_year t WHERE t.ship_to_id = b.ship_to_id AND t.item_id = b.item_id)
GROUP BY ship_to_id, item_id
