SELECT *
FROM (
    SELECT received_at,
        if(json_type(doc, '$.org') = 'VARCHAR', doc ->> '$.org', NULL) AS org,
        if(json_type(doc, '$.item_code') = 'VARCHAR', doc ->> '$.item_code', NULL) AS item_code,
        if(regexp_full_match(doc ->> '$.collection_date', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d'),
            try_cast(doc ->> '$.collection_date' AS TIMESTAMP), NULL) AS collection_date,
        if(json_type(doc, '$.recommended_total_qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> '$.recommended_total_qty' AS DOUBLE), NULL) AS recommended_total_qty,
        if(json_type(doc, '$.category_name') = 'VARCHAR', doc ->> '$.category_name', NULL) AS category_name,
        if(json_type(doc, '$.description') = 'VARCHAR', doc ->> '$.description', NULL) AS description,
        if(json_type(doc, '$.uom') = 'VARCHAR', doc ->> '$.uom', NULL) AS uom,
        if(json_type(doc, '$.run_period') LIKE '%BIGINT', try_cast(doc ->> '$.run_period' AS BIGINT), NULL)
            AS run_period,
        if(json_type(doc, '$.run_no') LIKE '%BIGINT', try_cast(doc ->> '$.run_no' AS BIGINT), NULL)
            AS run_no
    FROM (
        -- Of two equal keys the last counts, but DuckDB finds the first, so the members are reversed.
        SELECT received_at, '{' || array_to_string(list_reverse(list_transform(
            json_keys(sent), lambda key, i: to_json(key) || ':' || json_extract(sent, '$.*')[i])), ',') || '}' AS doc
        FROM (SELECT *, try_cast(payload AS JSON) AS sent FROM purchase_feed)
        -- DuckDB accepts a trailing comma, which JSON does not.
        WHERE NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]')
    )
)
WHERE org IS NOT NULL AND item_code IS NOT NULL AND collection_date IS NOT NULL AND isfinite(recommended_total_qty)
