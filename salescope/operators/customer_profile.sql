WITH first_row AS (
    SELECT c.*
    FROM dim_customer c
    WHERE c.customer_key = (SELECT min(c2.customer_key) FROM dim_customer c2 WHERE c2.ship_to_id = c.ship_to_id)
)
SELECT f.ship_to_id, f.customer_id, f.ship_to_name, f.date_created,
       fc.code AS freight_cd, fc.label AS freight_desc
FROM first_row f
LEFT JOIN (SELECT * FROM dim_codes WHERE code_set = 'freight') fc ON f.freightcode_key = fc.code_key
