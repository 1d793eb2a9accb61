SELECT invoice_date_key, customer_key, item_key, product_group_key, carrier_key, supplier_key,
       order_no, item_id, qty_shipped, extended_price,
       CAST(count(*) AS BIGINT) AS copies, min(load_ts) AS first_load, max(load_ts) AS last_load
FROM fact_sales
GROUP BY ALL
HAVING count(*) >= 2
