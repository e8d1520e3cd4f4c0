-- uses: usable_forecasts, normalized_records
SELECT f.*, coalesce(sum(r.recommended_total_qty), 0) AS actual_qty
FROM (
    SELECT run_date, org, item_code, start_week_date,
        ((start_week_date - min(start_week_date) OVER (PARTITION BY run_date, org)) // 7 + 1)::INT AS lead_weeks,
        max(recommended_total_qty) AS forecast_qty
    FROM usable_forecasts
    GROUP BY run_date, org, item_code, start_week_date
) AS f
LEFT JOIN normalized_records AS r ON r.org = f.org AND r.item_code = f.item_code
    AND collection_date >= start_week_date AND collection_date < start_week_date + 7
WHERE start_week_date + 7 <= (SELECT max(collection_date) FROM purchase_records)
GROUP BY ALL
