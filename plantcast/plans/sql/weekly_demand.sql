-- uses: numbered_records
SELECT org, item_code, week_number, sum(recommended_total_qty) AS recommended_total_qty,
    first_uom AS uom, first_cn_2 AS cn_2, count(*) AS records
FROM (
    SELECT *, first(uom) OVER series AS first_uom, first(cn_2) OVER series AS first_cn_2
    FROM numbered_records
    WINDOW series AS (PARTITION BY org, item_code ORDER BY collection_date, cn_2, uom)
)
GROUP BY org, item_code, week_number, first_uom, first_cn_2
