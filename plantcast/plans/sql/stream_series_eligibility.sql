-- uses: series_eligibility
SELECT org, item_code, last_ordered, recent_records, order_frequency
FROM series_eligibility
WHERE is_eligible
