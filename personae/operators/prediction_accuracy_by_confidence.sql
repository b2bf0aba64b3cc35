-- Observed accuracy per tenth of the calibrated probability.
SELECT floor(predicted_gender_probabilityCalibrated * 10) / 10 AS band,
       COUNT(*) AS people,
       COUNT(*) FILTER (WHERE lower(gender) = lower(predicted_gender)) AS correct,
       AVG(predicted_gender_probabilityCalibrated) AS mean_probability,
       COUNT(*) FILTER (WHERE lower(gender) = lower(predicted_gender)) / COUNT(*) AS accuracy
FROM users_names_data
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
  AND predicted_gender_probabilityCalibrated IS NOT NULL
GROUP BY ALL
