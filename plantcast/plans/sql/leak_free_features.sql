-- uses: weekly_panel
SELECT org, item_code, week_number, recommended_total_qty, uom, cn_2,
    lag(y, 1, 0) OVER weeks AS lag_1,
    lag(y, 2, 0) OVER weeks AS lag_2,
    lag(y, 4, 0) OVER weeks AS lag_4,
    lag(y, 8, 0) OVER weeks AS lag_8,
    if(week_number > 2, avg(y) OVER (weeks ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) AS rolling_avg_2,
    if(week_number > 4, avg(y) OVER (weeks ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS rolling_avg_4,
    if(week_number > 8, avg(y) OVER (weeks ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS rolling_avg_8,
    coalesce(if(lag(y, 3) OVER weeks = 0, sign(lag(y) OVER weeks), lag(y) OVER weeks / lag(y, 3) OVER weeks - 1), 0)
        AS rolling_pct_change_2,
    coalesce(if(lag(y, 5) OVER weeks = 0, sign(lag(y) OVER weeks), lag(y) OVER weeks / lag(y, 5) OVER weeks - 1), 0)
        AS rolling_pct_change_4,
    coalesce(if(lag(y, 9) OVER weeks = 0, sign(lag(y) OVER weeks), lag(y) OVER weeks / lag(y, 9) OVER weeks - 1), 0)
        AS rolling_pct_change_8,
    if(abs(sin(2 * pi() * week_number / 52)) < 1e-9, 0, sin(2 * pi() * week_number / 52)) AS week_sin,
    if(abs(cos(2 * pi() * week_number / 52)) < 1e-9, 0, cos(2 * pi() * week_number / 52)) AS week_cos,
    coalesce(max(y) OVER (weeks ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0, false)::INT AS is_live
FROM (SELECT *, recommended_total_qty AS y FROM weekly_panel)
WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number)
