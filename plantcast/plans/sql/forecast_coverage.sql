-- uses: usable_forecasts, prepared_records
SELECT org, item_code,
    CASE WHEN weeks IS NULL THEN 'missing' WHEN last_ordered IS NULL THEN 'stale' ELSE 'covered' END AS status,
    coalesce(weeks, 0) AS forecast_weeks, last_ordered
FROM (SELECT org, item_code, max(collection_date) AS last_ordered FROM prepared_records GROUP BY ALL)
FULL JOIN (
    SELECT org, item_code, count(DISTINCT start_week_date) AS weeks
    FROM usable_forecasts
    WHERE run_date = (SELECT max(run_date) FROM usable_forecasts)
    GROUP BY ALL
) USING (org, item_code)
