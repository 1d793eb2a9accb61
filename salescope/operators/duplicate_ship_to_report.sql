SELECT ship_to_id,
       list_sort(list(customer_key)) AS customer_keys,
       min(customer_key) AS kept_key,
       CAST(count(DISTINCT trim(ship_to_name)) AS BIGINT) AS names
FROM dim_customer
GROUP BY ship_to_id
HAVING count(*) >= 2
