-- uses: parsed_forecasts
WITH weeks AS (
    SELECT run_date, org, item_code, try_cast(start_week_date AS DATE) AS week, count(*) AS copies,
        count(DISTINCT try_cast(recommended_total_qty AS DOUBLE)) AS quantities
    FROM parsed_forecasts
    WHERE usable
    GROUP BY ALL
),
items AS (
    SELECT run_date, org, item_code, sum(copies - 1) AS repeats, count(*) FILTER (quantities > 1) AS conflicts,
        list(week ORDER BY week) = [min(week), min(week) + 7, min(week) + 14, min(week) + 21] AS complete
    FROM weeks
    GROUP BY run_date, org, item_code
)
SELECT run_date, org, row_count, unusable_rows, coalesce(sum(repeats), 0)::BIGINT AS repeated_rows,
    coalesce(sum(conflicts), 0)::BIGINT AS conflicting_weeks, count(item_code) AS series,
    count(*) FILTER (NOT complete) AS incomplete_series,
    unusable_rows = 0 AND repeated_rows = 0 AND incomplete_series = 0 AS is_sound
FROM (
    SELECT run_date, org, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows
    FROM parsed_forecasts
    GROUP BY ALL
) LEFT JOIN items USING (run_date, org)
GROUP BY run_date, org, row_count, unusable_rows
