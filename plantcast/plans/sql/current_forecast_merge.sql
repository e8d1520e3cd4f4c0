-- uses: usable_forecasts
SELECT *
FROM usable_forecasts
QUALIFY row_number() OVER (
    PARTITION BY org, item_code, start_week_date ORDER BY run_date DESC, recommended_total_qty DESC, week_number DESC
) = 1
