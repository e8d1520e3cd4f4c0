-- uses: training_values, scaler_statistics, category_codes
SELECT z.* EXCLUDE (cn_2, is_live, uom),
    c.code AS code_cn_2, l.code AS code_is_live, i.code AS code_item_code, u.code AS code_uom
FROM (
    SELECT org, item_code, week AS week_number, recommended_total_qty, cn_2, is_live::VARCHAR AS is_live, uom,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'week_number') AS z_week_number,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'lag_1') AS z_lag_1,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'lag_2') AS z_lag_2,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'lag_4') AS z_lag_4,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'lag_8') AS z_lag_8,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_avg_2') AS z_rolling_avg_2,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_avg_4') AS z_rolling_avg_4,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_avg_8') AS z_rolling_avg_8,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_pct_change_2') AS z_rolling_pct_change_2,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_pct_change_4') AS z_rolling_pct_change_4,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'rolling_pct_change_8') AS z_rolling_pct_change_8,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'week_sin') AS z_week_sin,
        max(if(abs(z) < 1e-9, 0, z)) FILTER (feature = 'week_cos') AS z_week_cos
    FROM (SELECT *, (x - mean) / scale AS z FROM training_values JOIN scaler_statistics USING (org, feature))
    WHERE feature_set = 'standard'
    GROUP BY ALL
) AS z
JOIN category_codes AS c ON c.org = z.org AND c.feature = 'cn_2' AND c.category = z.cn_2
JOIN category_codes AS l ON l.org = z.org AND l.feature = 'is_live' AND l.category = z.is_live
JOIN category_codes AS i ON i.org = z.org AND i.feature = 'item_code' AND i.category = z.item_code
JOIN category_codes AS u ON u.org = z.org AND u.feature = 'uom' AND u.category = z.uom
