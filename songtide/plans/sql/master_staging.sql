-- uses: staged_rows
SELECT * FROM staged_rows WHERE _meta_dt BETWEEN DATE '2024-03-31' AND DATE '2024-04-05'
