-- uses: clean_records
SELECT * REPLACE (
    upper(regexp_replace(item_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS item_code,
    upper(regexp_replace(uom, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS uom,
    upper(regexp_replace(cn_1, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cn_1,
    upper(regexp_replace(cn_2, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cn_2,
    upper(regexp_replace(cn_3, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cn_3,
    upper(regexp_replace(cn_4, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cn_4)
FROM clean_records
