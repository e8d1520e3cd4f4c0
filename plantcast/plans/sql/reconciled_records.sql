-- uses: eligible_records, item_attribute_conflicts
SELECT org, item_code, collection_date, recommended_total_qty,
    if(c.records IS NULL, r.cn_2, c.cn_2) AS cn_2,
    if(c.records IS NULL, r.cn_4, c.cn_4) AS cn_4,
    if(c.records IS NULL, r.description, c.description) AS description,
    uom, run_period, run_no,
    c.records IS NOT NULL
        AND (r.cn_2 <> c.cn_2 OR r.cn_4 <> c.cn_4 OR r.description IS DISTINCT FROM c.description) AS changed
FROM eligible_records AS r LEFT JOIN item_attribute_conflicts AS c USING (item_code)
