-- uses: training_values
SELECT org, feature, count(*) AS train_rows, if(abs(avg(x)) < 1e-9, 0, avg(x)) AS mean,
    if(stddev_pop(x) < 1e-9, 1, stddev_pop(x)) AS scale
FROM training_values
WHERE feature_set = 'standard'
GROUP BY org, feature
