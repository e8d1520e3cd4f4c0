SELECT *, coalesce(
    regexp_full_match(run_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
    AND try_cast(run_date AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(start_week_date, '\d{4}-\d\d-\d\d') AND try_cast(start_week_date AS DATE) IS NOT NULL
    AND regexp_full_match(week_number, '\d{1,9}')
    AND regexp_full_match(recommended_total_qty, '\d+(\.\d+)?([eE][+-]?\d+)?')
    AND isfinite(try_cast(recommended_total_qty AS DOUBLE)), false) AS usable
FROM published_forecasts
