-- uses: clean_records, series_eligibility
SELECT clean_records.*
FROM clean_records JOIN series_eligibility USING (org, item_code)
WHERE is_eligible
