-- uses: clean_records
SELECT *, (SELECT max(collection_date) FROM purchase_records) AS as_of
FROM clean_records
WHERE org IS NOT NULL
