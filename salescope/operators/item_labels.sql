WITH item AS (
    SELECT item_id, min(item_key) AS item_key FROM dim_item GROUP BY item_id
), bridge AS (
    SELECT item_key, min(supplier_key) AS supplier_key FROM dim_invloc GROUP BY item_key
)
SELECT i.item_id,
       replace(trim(i.item_id), '&', '') AS item,
       replace(trim(d.item_desc), '&', '') AS itemdesc,
       replace(trim(s.vendor_name), '&', '') AS vendor
FROM item i
JOIN dim_item d ON d.item_key = i.item_key
LEFT JOIN bridge b ON b.item_key = i.item_key
LEFT JOIN dim_supplier s ON s.supplier_key = b.supplier_key
