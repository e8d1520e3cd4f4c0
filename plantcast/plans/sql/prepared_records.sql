-- uses: reconciled_records
SELECT org,
    upper(regexp_replace(item_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS item_code,
    collection_date, recommended_total_qty,
    upper(regexp_replace(cn_2, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cn_2,
    upper(regexp_replace(uom, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS uom
FROM reconciled_records
