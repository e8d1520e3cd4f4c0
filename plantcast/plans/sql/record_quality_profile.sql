SELECT org, run_period, count(*) AS records,
    count(*) - count(DISTINCT (item_code, collection_date, y, category_name, description, uom, run_no)) AS repeats,
    count(*) FILTER (item_code IS NULL) AS no_item,
    count(*) FILTER (collection_date IS NULL) AS no_date,
    count(*) FILTER (uom IS NULL) AS no_uom,
    count(*) FILTER (y IS NULL OR NOT isfinite(y)) AS no_quantity,
    count(*) FILTER (isfinite(y) AND y <= 0) AS non_positive,
    count(*) FILTER (category_name IS NULL OR len(string_split(category_name, '.')) < 4) AS short_path,
    count(*) FILTER (len(string_split(category_name, '.')) > 4) AS long_path,
    count(*) FILTER (year(collection_date) * 100 + month(collection_date) < run_period) AS late
FROM (SELECT *, recommended_total_qty AS y FROM purchase_records)
GROUP BY org, run_period
