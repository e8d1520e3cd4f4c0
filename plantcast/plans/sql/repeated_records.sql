SELECT org, item_code, collection_date, recommended_total_qty, category_name, description, uom,
    count(*) AS copies, count(DISTINCT (run_period, run_no)) AS runs,
    min(run_no) AS first_run_no, max(run_no) AS last_run_no,
    if(isfinite(recommended_total_qty) AND recommended_total_qty > 0, recommended_total_qty * (runs - 1), 0)
        AS recounted_qty
FROM purchase_records
GROUP BY org, item_code, collection_date, recommended_total_qty, category_name, description, uom
HAVING count(*) > 1
