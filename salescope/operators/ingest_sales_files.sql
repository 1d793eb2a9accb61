SELECT * FROM (
    SELECT s.*,
           CASE WHEN NOT coalesce(regexp_full_match(s.invoice_date_key, '[0-9]{8}')
                                  AND try_strptime(s.invoice_date_key, '%Y%m%d') IS NOT NULL, false)
                     THEN 'bad_date_key'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = s.customer_key)
                     THEN 'unknown_customer' END AS reason
    FROM fact_sales s
) t
WHERE reason IS NOT NULL
