-- uses: scaler_statistics
SELECT org, feature, s.mean, s.scale, m.mean AS saved_mean, m.scale AS saved_scale,
    (s.mean - m.mean) / m.scale AS mean_shift, s.scale / m.scale AS scale_ratio,
    round(abs(mean_shift), 6) > 0.5 AS drifted
FROM scaler_statistics AS s
JOIN (SELECT org, unnest(scaler, recursive := true) FROM saved_models) AS m USING (org, feature)
