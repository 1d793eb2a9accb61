SELECT cat FROM dim_productgroup WHERE cat IS NOT NULL
UNION
SELECT 'all'
