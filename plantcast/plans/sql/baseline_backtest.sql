-- uses: weekly_panel, plant_spans
WITH panel AS (
    SELECT org, item_code, week_number, y, avg(y) OVER (weeks ROWS 7 PRECEDING) AS mean_8,
        lag(y, 52, 0) OVER weeks AS last_year
    FROM (SELECT *, recommended_total_qty AS y FROM weekly_panel) JOIN plant_spans USING (org)
    WHERE week_number <= last_week
    WINDOW weeks AS (PARTITION BY org, item_code ORDER BY week_number)
),
cases AS (
    SELECT org, (t.week_number - o.week_number)::INT AS lead_weeks, t.y,
        0::DOUBLE AS zero, o.y AS last_week, o.mean_8, t.last_year
    FROM panel AS o JOIN panel AS t USING (org, item_code)
    WHERE o.week_number >= 8 AND t.week_number - o.week_number BETWEEN 1 AND 4
)
SELECT org, method, lead_weeks, count(*) AS cases, sqrt(avg((guess - y) ^ 2)) AS rmse, avg(abs(guess - y)) AS mae
FROM (UNPIVOT cases ON zero, last_week, mean_8, last_year INTO NAME method VALUE guess)
GROUP BY org, method, lead_weeks
