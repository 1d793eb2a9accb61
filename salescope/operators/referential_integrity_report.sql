WITH checks AS (
    SELECT 'fact_sales' AS table_name, 'invoice_date_key' AS column_name, count(*) AS total_rows,
           count(*) FILTER (WHERE invoice_date_key IS NULL) AS null_rows,
           count(*) FILTER (WHERE invoice_date_key IS NOT NULL AND invoice_date_key NOT IN (SELECT date_key FROM dim_fiscaldates)) AS unmatched_rows
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'customer_key', count(*), count(*) FILTER (WHERE customer_key IS NULL),
           count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer))
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'item_key', count(*), count(*) FILTER (WHERE item_key IS NULL),
           count(*) FILTER (WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM dim_item))
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'product_group_key', count(*), count(*) FILTER (WHERE product_group_key IS NULL),
           count(*) FILTER (WHERE product_group_key IS NOT NULL AND product_group_key NOT IN (SELECT product_group_key FROM dim_productgroup))
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'carrier_key', count(*), count(*) FILTER (WHERE carrier_key IS NULL),
           count(*) FILTER (WHERE carrier_key IS NOT NULL AND carrier_key NOT IN (SELECT code_key FROM dim_codes WHERE code_set = 'carrier'))
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'supplier_key', count(*), count(*) FILTER (WHERE supplier_key IS NULL),
           count(*) FILTER (WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_key FROM dim_supplier))
    FROM fact_sales
    UNION ALL
    SELECT 'fact_orders', 'order_date_key', count(*), count(*) FILTER (WHERE order_date_key IS NULL),
           count(*) FILTER (WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM dim_fiscaldates))
    FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'customer_key', count(*), count(*) FILTER (WHERE customer_key IS NULL),
           count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer))
    FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'location_key', count(*), count(*) FILTER (WHERE location_key IS NULL),
           count(*) FILTER (WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location))
    FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'pid_key', count(*), count(*) FILTER (WHERE pid_key IS NULL),
           count(*) FILTER (WHERE pid_key IS NOT NULL AND pid_key NOT IN (SELECT code_key FROM dim_codes WHERE code_set = 'employee'))
    FROM fact_orders
    UNION ALL
    SELECT 'fact_credit', 'ship_to_id', count(*), count(*) FILTER (WHERE ship_to_id IS NULL),
           count(*) FILTER (WHERE ship_to_id IS NOT NULL AND ship_to_id NOT IN (SELECT ship_to_id FROM dim_customer))
    FROM fact_credit
    UNION ALL
    SELECT 'fact_credit', 'terms_key', count(*), count(*) FILTER (WHERE terms_key IS NULL),
           count(*) FILTER (WHERE terms_key IS NOT NULL AND terms_key NOT IN (SELECT code_key FROM dim_codes WHERE code_set = 'terms'))
    FROM fact_credit
    UNION ALL
    SELECT 'dim_customer', 'freightcode_key', count(*), count(*) FILTER (WHERE freightcode_key IS NULL),
           count(*) FILTER (WHERE freightcode_key IS NOT NULL AND freightcode_key NOT IN (SELECT code_key FROM dim_codes WHERE code_set = 'freight'))
    FROM dim_customer
    UNION ALL
    SELECT 'dim_customer', 'location_key', count(*), count(*) FILTER (WHERE location_key IS NULL),
           count(*) FILTER (WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location))
    FROM dim_customer
    UNION ALL
    SELECT 'dim_invloc', 'item_key', count(*), count(*) FILTER (WHERE item_key IS NULL),
           count(*) FILTER (WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM dim_item))
    FROM dim_invloc
    UNION ALL
    SELECT 'dim_invloc', 'supplier_key', count(*), count(*) FILTER (WHERE supplier_key IS NULL),
           count(*) FILTER (WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_key FROM dim_supplier))
    FROM dim_invloc
)
SELECT table_name, column_name, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(null_rows AS BIGINT) AS null_rows, CAST(unmatched_rows AS BIGINT) AS unmatched_rows
FROM checks
