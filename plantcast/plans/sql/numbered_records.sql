-- uses: prepared_records
SELECT *, (epoch_us(collection_date) - epoch_us(anchor_ts)) // 604800000000 + 1 AS week_number
FROM (SELECT *, min(collection_date) OVER (PARTITION BY org) AS anchor_ts FROM prepared_records)
