-- uses: series_records
WITH settings AS (
    SELECT *
    FROM unnest([1, 3, 6]) AS a(active_months), unnest([6, 12, 24]) AS f(frequency_months),
        unnest([5, 10, 20]) AS m(min_orders)
),
passed AS (
    SELECT active_months, frequency_months, min_orders, org, item_code, count(*) AS history
    FROM settings, series_records
    GROUP BY ALL
    HAVING count(*) FILTER (collection_date >= as_of - to_months(active_months)) >= 1
        AND count(*) FILTER (collection_date >= as_of - to_months(frequency_months)) >= min_orders
)
SELECT active_months, frequency_months, min_orders, count(org) AS series, count(DISTINCT org) AS plants,
    coalesce(sum(history), 0)::BIGINT AS records,
    coalesce(sum(history), 0) / nullif((SELECT count(*) FROM series_records), 0) AS record_share
FROM settings LEFT JOIN passed USING (active_months, frequency_months, min_orders)
GROUP BY active_months, frequency_months, min_orders
