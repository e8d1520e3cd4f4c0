-- uses: weekly_panel, plant_spans
SELECT org, item_code, min(week_number) AS first_week, count(*) AS live_weeks, count(size) AS demand_weeks,
    count(*) / count(size) AS weeks_per_demand, avg(size) AS mean_size, var_pop(size) / avg(size) ^ 2 AS size_cv2,
    max(week_number - latest_demand) AS longest_gap
FROM (
    SELECT *, nullif(recommended_total_qty, 0) AS size,
        max(if(recommended_total_qty > 0, week_number, NULL)) OVER weeks AS latest_demand
    FROM weekly_panel
    WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number)
) JOIN plant_spans USING (org)
WHERE week_number <= last_week AND latest_demand IS NOT NULL
GROUP BY org, item_code
