-- uses: series_records
SELECT org, item_code, as_of, max(collection_date) AS last_ordered,
    count(*) FILTER (collection_date >= as_of - INTERVAL 3 MONTH) AS recent_records,
    count(*) FILTER (collection_date >= as_of - INTERVAL 12 MONTH) AS order_frequency,
    recent_records >= 1 AS is_active,
    recent_records >= 1 AND order_frequency >= 10 AS is_eligible
FROM series_records
GROUP BY org, item_code, as_of
