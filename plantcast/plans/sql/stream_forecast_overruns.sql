-- uses: stream_feed_ingest, current_forecast_merge
SELECT org, item_code, start_week_date, forecast_qty, sum(quantity) AS actual_qty, count(*) AS records,
    min(collection_date) FILTER (so_far > forecast_qty) AS exceeded_at
FROM (
    SELECT f.org, f.item_code, start_week_date, f.recommended_total_qty AS forecast_qty, collection_date,
        r.recommended_total_qty AS quantity,
        sum(quantity) OVER (PARTITION BY f.org, f.item_code, start_week_date ORDER BY collection_date) AS so_far
    FROM current_forecast_merge AS f
    JOIN stream_feed_ingest AS r ON r.org = f.org
        AND upper(regexp_replace(r.item_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) = f.item_code
        AND collection_date >= start_week_date AND collection_date < start_week_date + 7
    WHERE r.recommended_total_qty > 0
)
GROUP BY org, item_code, start_week_date, forecast_qty
HAVING actual_qty > forecast_qty
