SELECT l.customer,
       CAST(count(*) AS BIGINT) AS entries,
       CASE WHEN l.customer IN (SELECT legacy_customer FROM dim_customer WHERE legacy_customer IS NOT NULL) THEN 'matched'
            WHEN trim(l.customer) IN (SELECT trim(legacy_customer) FROM dim_customer WHERE legacy_customer IS NOT NULL) THEN 'near'
            ELSE 'unmatched' END AS status,
       CAST((SELECT count(DISTINCT c.ship_to_id) FROM dim_customer c WHERE c.legacy_customer = l.customer) AS BIGINT) AS ship_tos
FROM customer_list l
GROUP BY l.customer
