SELECT s.*
FROM fact_sales s
WHERE coalesce(regexp_full_match(s.invoice_date_key, '[0-9]{8}')
               AND try_strptime(s.invoice_date_key, '%Y%m%d') IS NOT NULL, false)
  AND EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = s.customer_key)
