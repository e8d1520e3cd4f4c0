-- uses: weekly_panel
SELECT org, item_code, week_number, recommended_total_qty, uom, cn_2,
    lag(y, 1, 0) OVER weeks AS lag_1,
    lag(y, 2, 0) OVER weeks AS lag_2,
    lag(y, 4, 0) OVER weeks AS lag_4,
    lag(y, 8, 0) OVER weeks AS lag_8,
    coalesce(last_value(mean_2 IGNORE NULLS) OVER plant, 0) AS rolling_avg_2,
    coalesce(last_value(mean_4 IGNORE NULLS) OVER plant, 0) AS rolling_avg_4,
    coalesce(last_value(mean_8 IGNORE NULLS) OVER plant, 0) AS rolling_avg_8,
    coalesce(if(lag(y, 2) OVER weeks = 0, sign(y), y / lag(y, 2) OVER weeks - 1), 0)
        AS rolling_pct_change_2,
    coalesce(if(lag(y, 4) OVER weeks = 0, sign(y), y / lag(y, 4) OVER weeks - 1), 0)
        AS rolling_pct_change_4,
    coalesce(if(lag(y, 8) OVER weeks = 0, sign(y), y / lag(y, 8) OVER weeks - 1), 0)
        AS rolling_pct_change_8,
    if(abs(sin(2 * pi() * week_number / 52)) < 1e-9, 0, sin(2 * pi() * week_number / 52)) AS week_sin,
    if(abs(cos(2 * pi() * week_number / 52)) < 1e-9, 0, cos(2 * pi() * week_number / 52)) AS week_cos,
    (max(y) OVER weeks > 0)::INT AS is_live
FROM (
    SELECT *,
        if(week_number >= 2, avg(y) OVER (weeks ROWS 1 PRECEDING), NULL) AS mean_2,
        if(week_number >= 4, avg(y) OVER (weeks ROWS 3 PRECEDING), NULL) AS mean_4,
        if(week_number >= 8, avg(y) OVER (weeks ROWS 7 PRECEDING), NULL) AS mean_8
    FROM (SELECT *, recommended_total_qty AS y FROM weekly_panel)
    WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number)
)
WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number),
    plant AS (PARTITION BY org ORDER BY item_code, week_number)
