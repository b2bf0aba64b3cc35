-- Right, wrong and percent right of predicted against stated gender per country.
WITH kept AS (
  SELECT country, COUNT(*) AS total_records,
         COUNT(*) FILTER (WHERE lower(gender) = lower(predicted_gender)) AS correct_predictions
  FROM users_names_data
  WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
  GROUP BY country
)
SELECT country, total_records, correct_predictions,
       total_records - correct_predictions AS incorrect_predictions,
       CAST((correct_predictions::HUGEINT * 20000 + total_records) // (2 * total_records) AS DOUBLE) / 100
         AS prediction_accuracy_percent
FROM kept
ORDER BY prediction_accuracy_percent DESC
