-- uses: plant_spans
SELECT org, week_number, anchor_ts::DATE + 7 * (week_number::INT - 1) AS start_week_date, anchor_ts, last_week,
    week_number > last_week AS is_future
FROM (SELECT *, unnest(generate_series(1, last_week + 4)) AS week_number FROM plant_spans)
