-- Landed records that pass every check, flattened and enriched.
SELECT f.record_id, f.* EXCLUDE (record_id), e.predicted_gender, e.predicted_gender_score, e.predicted_gender_probabilityCalibrated
FROM @flatten_records@ f JOIN @enrich_records@ e ON e.record_id = f.record_id
WHERE f.record_id NOT IN (SELECT record_id FROM @find_missing_fields@)
  AND f.record_id NOT IN (SELECT record_id FROM @find_bad_birth_dates@)
  AND f.record_id NOT IN (SELECT record_id FROM @find_unenriched@)
