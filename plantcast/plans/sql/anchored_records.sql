-- uses: normalized_records
SELECT normalized_records.*, anchor_ts,
    (epoch_us(collection_date) - epoch_us(anchor_ts)) // 604800000000 + 1 AS week_number
FROM normalized_records JOIN saved_models USING (org)
WHERE collection_date >= anchor_ts
