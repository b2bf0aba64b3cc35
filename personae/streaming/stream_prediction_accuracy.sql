-- The accuracy report on the landed records.
WITH users_names_data AS (
  SELECT f.country, f.gender, e.predicted_gender
  FROM @flatten_records@ f JOIN @enrich_records@ e ON e.record_id = f.record_id
)
SELECT * FROM @prediction_accuracy@
