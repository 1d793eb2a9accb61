SELECT custcredit_key, terms_key, ship_to_id,
       credit_limit AS crd_limit,
       amount_paid AS curr_due
FROM fact_credit
