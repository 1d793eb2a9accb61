-- uses: last_purchase
SELECT * FROM last_purchase
