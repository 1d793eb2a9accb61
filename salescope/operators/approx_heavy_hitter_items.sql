SELECT item_id, CAST(count(*) AS BIGINT) AS lines_est
FROM fact_sales
GROUP BY item_id
HAVING count(*) >= 0.005 * (SELECT count(*) FROM fact_sales)
