-- uses: series_records
WITH verdicts AS (
    SELECT org, item_code, months_back, cutoff,
        count(*) FILTER (collection_date BETWEEN cutoff - INTERVAL 3 MONTH AND cutoff) >= 1
            AND count(*) FILTER (collection_date BETWEEN cutoff - INTERVAL 12 MONTH AND cutoff) >= 10 AS passes
    FROM (SELECT *, k::INT AS months_back, as_of - to_months(k::INT) AS cutoff FROM series_records, range(13) AS r(k))
    GROUP BY org, item_code, months_back, cutoff
)
SELECT a.org, a.months_back, a.cutoff, count(*) FILTER (a.passes) AS eligible,
    count(*) FILTER (a.passes AND NOT b.passes) AS entered, count(*) FILTER (b.passes AND NOT a.passes) AS dropped
FROM verdicts AS a JOIN verdicts AS b USING (org, item_code)
WHERE b.months_back = a.months_back + 1
GROUP BY a.org, a.months_back, a.cutoff
