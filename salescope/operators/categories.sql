SELECT cat, min(cat_desc) AS cat_desc FROM dim_productgroup WHERE cat IS NOT NULL GROUP BY cat
