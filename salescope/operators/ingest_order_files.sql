SELECT * FROM (
    SELECT o.*,
           CASE WHEN NOT coalesce(regexp_full_match(o.order_date_key, '[0-9]{8}')
                                  AND try_strptime(o.order_date_key, '%Y%m%d') IS NOT NULL, false)
                     THEN 'bad_date_key'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = o.customer_key)
                     THEN 'unknown_customer'
                WHEN NOT (coalesce(o.quote_flag IN ('Y', 'N'), false)
                          AND coalesce(o.project_quote_flag IN ('0', '1'), false))
                     THEN 'bad_flag' END AS reason
    FROM fact_orders o
) t
WHERE reason IS NOT NULL
