-- uses: periods
SELECT * FROM periods
