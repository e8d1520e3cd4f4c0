-- uses: anchored_records
SELECT org, item_code, week_number, anchor_ts::DATE + 7 * (week_number::INT - 1) AS start_week_date,
    sum(recommended_total_qty) AS recommended_total_qty, count(*) AS records
FROM anchored_records
GROUP BY org, item_code, week_number, anchor_ts
