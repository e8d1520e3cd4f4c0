-- uses: eligible_records
SELECT counts.*, collection_date AS latest_date, cn_2, cn_4, description
FROM (
    SELECT item_code, count(DISTINCT cn_2) AS cn_2_values, count(DISTINCT cn_4) AS cn_4_values,
        count(DISTINCT description) AS description_values, count(DISTINCT org) AS plants, count(*) AS records
    FROM eligible_records
    GROUP BY item_code
) AS counts JOIN eligible_records USING (item_code)
WHERE greatest(cn_2_values, cn_4_values, description_values) > 1
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY collection_date DESC, cn_4, cn_2, description NULLS LAST) = 1
