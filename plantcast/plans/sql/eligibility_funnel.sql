-- uses: clean_records, series_eligibility
SELECT org,
    count(*) FILTER (step = 'raw') AS raw_records,
    count(*) FILTER (step = 'distinct') AS distinct_records,
    count(*) FILTER (step = 'clean') AS cleaned_records,
    count(*) FILTER (step = 'clean' AND is_active) AS active_records,
    count(*) FILTER (step = 'clean' AND is_eligible) AS eligible_records,
    count(*) FILTER (step = 'series') AS series,
    count(*) FILTER (step = 'series' AND is_active) AS active_series,
    count(*) FILTER (step = 'series' AND is_eligible) AS eligible_series
FROM (
    SELECT org, 'series' AS step, is_active, is_eligible FROM series_eligibility
    UNION ALL SELECT org, 'clean', is_active, is_eligible
        FROM clean_records LEFT JOIN series_eligibility USING (org, item_code)
    UNION ALL SELECT org, 'distinct', NULL, NULL FROM (SELECT DISTINCT * FROM purchase_records)
    UNION ALL SELECT org, 'raw', NULL, NULL FROM purchase_records
)
GROUP BY org
