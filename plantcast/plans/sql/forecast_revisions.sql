-- uses: usable_forecasts
SELECT *, lag(run_date) OVER runs AS previous_run_date, lag(forecast_qty) OVER runs AS previous_qty,
    forecast_qty - previous_qty AS change_qty
FROM (
    SELECT org, item_code, start_week_date, run_date, max(recommended_total_qty) AS forecast_qty
    FROM usable_forecasts
    GROUP BY ALL
)
WINDOW runs AS (PARTITION BY org, item_code, start_week_date ORDER BY run_date)
QUALIFY previous_run_date IS NOT NULL
