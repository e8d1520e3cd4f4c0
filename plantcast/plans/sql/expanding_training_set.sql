-- uses: prepare_model_data, plant_spans
SELECT prepare_model_data.*
FROM prepare_model_data JOIN plant_spans USING (org)
WHERE week_number <= last_week
