-- uses: parsed_forecasts
SELECT org, item_code, try_cast(start_week_date AS DATE) AS start_week_date,
    try_cast(week_number AS BIGINT) AS week_number, try_cast(recommended_total_qty AS DOUBLE) AS recommended_total_qty,
    try_cast(run_date AS TIMESTAMP) AS run_date
FROM parsed_forecasts
WHERE usable
