-- uses: clean_records
SELECT item_code, collection_date AS latest_date, cn_2, cn_4, description, conflicted
FROM clean_records JOIN (
    SELECT item_code,
        greatest(count(DISTINCT cn_2), count(DISTINCT cn_4), count(DISTINCT description)) > 1 AS conflicted
    FROM clean_records
    GROUP BY item_code
) USING (item_code)
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY collection_date DESC, cn_4, cn_2, description NULLS LAST) = 1
