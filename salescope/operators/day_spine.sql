-- uses: periods, category_axis
SELECT p.date_id, d.date_id_py, d.dt, a.cat
FROM periods p
JOIN dim_fiscaldates d ON d.date_id = p.date_id
CROSS JOIN category_axis a
WHERE p.fm = 'CYFM' AND d.week_day BETWEEN 2 AND 6 AND a.cat <> '0'
