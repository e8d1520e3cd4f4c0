-- uses: anchored_records
SELECT org, item_code, week_number, sum(recommended_total_qty) AS recommended_total_qty, count(*) AS records,
    sum(recommended_total_qty) FILTER (delivery IS NULL) AS base_qty
FROM anchored_records
LEFT JOIN (SELECT DISTINCT run_period AS delivery FROM anchored_records ORDER BY 1 DESC NULLS LAST LIMIT 2)
    ON run_period = delivery
GROUP BY org, item_code, week_number
