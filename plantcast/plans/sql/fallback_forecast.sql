-- uses: clean_records, series_eligibility
WITH weeks AS (
    SELECT org, item_code, (epoch_us(as_of) - epoch_us(collection_date)) // 604800000000 AS age,
        sum(recommended_total_qty) AS size,
        (lag(age) OVER (PARTITION BY org, item_code ORDER BY age DESC) - age)::DOUBLE AS gap
    FROM clean_records JOIN series_eligibility USING (org, item_code)
    WHERE is_active AND NOT is_eligible
    GROUP BY org, item_code, age
)
SELECT *, smoothed_size / smoothed_gap AS weekly_forecast
FROM (
    SELECT org, item_code, count(*) AS demand_weeks,
        list_reduce(list(size ORDER BY age DESC), lambda s, x: s + 0.1 * (x - s)) AS smoothed_size,
        list_reduce(list(gap ORDER BY age DESC) FILTER (gap > 0), lambda s, x: s + 0.1 * (x - s)) AS smoothed_gap
    FROM weeks
    GROUP BY org, item_code
)
