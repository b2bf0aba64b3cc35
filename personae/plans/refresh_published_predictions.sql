-- The people table with the newest usable answer of each exact name pair.
SELECT u.* REPLACE (
  CASE WHEN n.response_id IS NULL THEN u.predicted_gender ELSE n.predicted_gender END AS predicted_gender,
  CASE WHEN n.response_id IS NULL THEN u.predicted_gender_score ELSE n.predicted_gender_score END AS predicted_gender_score,
  CASE WHEN n.response_id IS NULL THEN u.predicted_gender_probabilityCalibrated
       ELSE n.predicted_gender_probabilityCalibrated END AS predicted_gender_probabilityCalibrated)
FROM users_names_data u
LEFT JOIN @latest_prediction_per_name@ n ON n.first_name = u.first_name AND n.last_name = u.last_name
