-- uses: prepared_records, weekly_demand
SELECT org, item_code, uom, count(*) AS records, sum(recommended_total_qty) AS total_qty,
    min(collection_date) AS first_seen, max(collection_date) AS last_seen, uom = panel_unit AS is_panel_unit
FROM prepared_records
JOIN (SELECT DISTINCT org, item_code, uom AS panel_unit FROM weekly_demand) USING (org, item_code)
GROUP BY org, item_code, uom, panel_unit
QUALIFY count(nullif(uom, 'NA')) OVER (PARTITION BY org, item_code) > 1
