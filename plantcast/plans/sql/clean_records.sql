SELECT org, coalesce(item_code, 'NA') AS item_code, collection_date, recommended_total_qty, category_name,
    coalesce(levels[1], 'NA') AS cn_1, coalesce(levels[2], 'NA') AS cn_2,
    coalesce(levels[3], 'NA') AS cn_3, coalesce(levels[4], 'NA') AS cn_4,
    description, coalesce(uom, 'NA') AS uom, run_period, run_no
FROM (SELECT DISTINCT *, string_split(category_name, '.') AS levels FROM purchase_records)
WHERE isfinite(recommended_total_qty) AND recommended_total_qty > 0 AND collection_date IS NOT NULL
    AND coalesce(len(levels), 0) <= 4
