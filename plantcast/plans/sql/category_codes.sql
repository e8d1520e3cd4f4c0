-- uses: prepare_model_data
SELECT org, feature, category, row_number() OVER (PARTITION BY org, feature ORDER BY category) - 1 AS code,
    count(*) AS row_count
FROM (
    UNPIVOT (SELECT org, cn_2, is_live::VARCHAR AS is_live, item_code, uom FROM prepare_model_data)
    ON cn_2, is_live, item_code, uom INTO NAME feature VALUE category
)
GROUP BY org, feature, category
