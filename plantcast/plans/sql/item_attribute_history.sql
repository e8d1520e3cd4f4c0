-- uses: clean_records
WITH states AS (
    SELECT item_code, cn_2, cn_4, description, collection_date AS valid_from
    FROM clean_records
    QUALIFY row_number() OVER (PARTITION BY item_code, collection_date ORDER BY cn_4, cn_2, description NULLS LAST) = 1
),
changes AS (
    SELECT *
    FROM states
    QUALIFY [cn_2, cn_4, description]
        IS DISTINCT FROM lag([cn_2, cn_4, description]) OVER (PARTITION BY item_code ORDER BY valid_from)
)
SELECT item_code, row_number() OVER item AS version, cn_2, cn_4, description, valid_from,
    lead(valid_from) OVER item AS valid_to
FROM changes
WINDOW item AS (PARTITION BY item_code ORDER BY valid_from)
