SELECT item_id,
       CAST(count(*) AS BIGINT) AS lines,
       min(price) AS min_price,
       max(price) AS max_price,
       avg(price) AS mean_price,
       stddev_samp(price) AS stddev_price
FROM (
    SELECT item_id, CAST(extended_price AS DOUBLE) / CAST(qty_shipped AS DOUBLE) AS price
    FROM fact_sales WHERE qty_shipped <> 0
) t
GROUP BY item_id
