-- uses: numbered_records
SELECT org, anchor_ts, max(week_number) AS last_week
FROM numbered_records
GROUP BY org, anchor_ts
