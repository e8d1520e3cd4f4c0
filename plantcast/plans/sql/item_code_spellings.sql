-- uses: clean_records, series_eligibility
SELECT org, upper(regexp_replace(item_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS item_code,
    count(*) AS spellings, count(*) FILTER (is_eligible) AS eligible_spellings, sum(history)::BIGINT AS records,
    sum(if(is_eligible, 0, history))::BIGINT AS dropped_records,
    sum(recent_records) >= 1 AND sum(order_frequency) >= 10 AS eligible_if_merged
FROM series_eligibility
JOIN (SELECT org, item_code, count(*) AS history FROM clean_records GROUP BY ALL) USING (org, item_code)
GROUP BY 1, 2
HAVING count(*) > 1
