-- uses: normalized_records
SELECT date_trunc('month', collection_date)::DATE AS month_start, uom, depth,
    if(depth >= 1, cn_1, NULL) AS cn_1, if(depth >= 2, cn_2, NULL) AS cn_2,
    if(depth >= 3, cn_3, NULL) AS cn_3, if(depth >= 4, cn_4, NULL) AS cn_4,
    count(*) AS records, count(DISTINCT item_code) AS item_count, sum(recommended_total_qty) AS total_qty
FROM normalized_records, unnest([0, 1, 2, 3, 4]) AS depths(depth)
GROUP BY 1, 2, 3, 4, 5, 6, 7
