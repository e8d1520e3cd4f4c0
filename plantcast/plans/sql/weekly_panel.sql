-- uses: weekly_demand, plant_week_calendar
SELECT org, item_code, week_number, coalesce(recommended_total_qty, 0) AS recommended_total_qty, s.uom, s.cn_2
FROM (SELECT DISTINCT org, item_code, uom, cn_2 FROM weekly_demand) AS s
JOIN plant_week_calendar USING (org)
LEFT JOIN weekly_demand USING (org, item_code, week_number)
