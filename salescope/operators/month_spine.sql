-- uses: periods, category_axis
SELECT DISTINCT CAST(concat(p.yyyy, p.mm, '01') AS INTEGER) AS date_id, p.mm, a.cat
FROM periods p, category_axis a
WHERE p.fy = 'CY'
