-- uses: weekly_panel, plant_spans
SELECT org, item_code, week_number, y AS recommended_total_qty,
    lag(y, 13, 0) OVER weeks AS lag_13,
    lag(y, 26, 0) OVER weeks AS lag_26,
    lag(y, 52, 0) OVER weeks AS lag_52,
    if(week_number >= 13, avg(y) OVER (weeks ROWS 12 PRECEDING), 0) AS rolling_avg_13,
    if(week_number >= 52, avg(y) OVER (weeks ROWS 51 PRECEDING), 0) AS rolling_avg_52,
    coalesce(if(lag(y, 13) OVER weeks = 0, sign(y), y / lag(y, 13) OVER weeks - 1), 0)
        AS rolling_pct_change_13,
    coalesce(if(lag(y, 52) OVER weeks = 0, sign(y), y / lag(y, 52) OVER weeks - 1), 0)
        AS rolling_pct_change_52
FROM (
    SELECT org, item_code, week_number, recommended_total_qty AS y FROM weekly_panel
    UNION ALL
    SELECT org, item_code, unnest(generate_series(last_week + 5, last_week + 13)), 0
    FROM weekly_panel JOIN plant_spans USING (org)
    WHERE week_number = 1
)
WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number)
