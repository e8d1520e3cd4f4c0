-- uses: prepare_model_data, leak_free_features, plant_spans
UNPIVOT (
    SELECT * REPLACE (week_number::DOUBLE AS week_number), week_number AS week
    FROM (
        SELECT *, 'standard' AS feature_set FROM prepare_model_data
        UNION ALL
        SELECT *, 'leak_free' FROM leak_free_features
    ) JOIN plant_spans USING (org)
    WHERE week_number <= last_week
)
ON week_number, lag_1, lag_2, lag_4, lag_8, rolling_avg_2, rolling_avg_4, rolling_avg_8,
    rolling_pct_change_2, rolling_pct_change_4, rolling_pct_change_8, week_sin, week_cos
INTO NAME feature VALUE x
