-- uses: training_values
WITH RECURSIVE nodes AS (
    SELECT org, tree_no, generate_subscripts(tree.nodes, 1) - 1 AS node_no, unnest(tree.nodes, max_depth := 2)
    FROM (SELECT org, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM saved_models)
),
inputs AS (
    SELECT org, item_code, week, feature, (x - mean) / scale AS z, uom, cn_2, is_live, recommended_total_qty
    FROM training_values JOIN (SELECT org, unnest(scaler, recursive := true) FROM saved_models) USING (org, feature)
    WHERE feature_set = 'standard'
),
paths AS (
    SELECT org, item_code, week, recommended_total_qty, tree_no, node_no
    FROM inputs JOIN nodes USING (org)
    WHERE inputs.feature = 'week_number' AND node_no = 0
    UNION ALL
    SELECT p.org, p.item_code, p.week, p.recommended_total_qty, tree_no,
        if(if(threshold IS NOT NULL, z < threshold, list_contains(categories, CASE n.feature
            WHEN 'item_code' THEN p.item_code WHEN 'uom' THEN uom WHEN 'cn_2' THEN cn_2 ELSE is_live::VARCHAR END)),
            yes_node, no_node)
    FROM paths AS p
    JOIN nodes AS n USING (org, tree_no, node_no)
    JOIN inputs AS i ON i.org = p.org AND i.item_code = p.item_code AND i.week = p.week
        AND i.feature = if(threshold IS NULL, 'week_number', n.feature)
    WHERE n.feature IS NOT NULL
)
SELECT org, item_code, week AS week_number, recommended_total_qty, base_score + sum(value) AS prediction
FROM paths JOIN nodes USING (org, tree_no, node_no) JOIN saved_models USING (org)
WHERE feature IS NULL
GROUP BY org, item_code, week, recommended_total_qty, base_score
