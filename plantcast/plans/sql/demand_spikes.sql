-- uses: numbered_records
SELECT org, item_code, uom, collection_date, recommended_total_qty,
    count(*) OVER peers AS peer_records, median(recommended_total_qty) OVER peers AS median_qty,
    week_number, sum(recommended_total_qty) OVER (PARTITION BY org, item_code, week_number) AS week_qty
FROM numbered_records
WINDOW peers AS (PARTITION BY org, item_code, uom)
QUALIFY recommended_total_qty > 5 * median_qty
