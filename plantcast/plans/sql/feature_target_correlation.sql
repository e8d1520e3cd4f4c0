-- uses: training_values
SELECT org, feature_set, feature, count(*) AS train_rows,
    CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= 1e-9 THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END
        AS correlation
FROM (SELECT *, recommended_total_qty AS y FROM training_values)
GROUP BY org, feature_set, feature
