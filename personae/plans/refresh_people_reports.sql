-- The five reports on the merged people table, one row per report and item.
WITH merged AS (
  SELECT * FROM @upsert_people_by_email@
), users_names_data AS (
  SELECT * FROM merged
)
SELECT 'above_average_age' AS report, country AS item, CAST(COUNT(*) AS DOUBLE) AS value
FROM @above_average_age@ GROUP BY country
UNION ALL
SELECT 'name_diversity_histogram', CAST(num_dist_first_names AS VARCHAR), CAST(states_num AS DOUBLE) FROM @name_diversity_histogram@
UNION ALL
SELECT 'prediction_accuracy', country, prediction_accuracy_percent FROM @prediction_accuracy@
UNION ALL
SELECT 'top_birth_month', country, CAST(birth_month AS DOUBLE) FROM @top_birth_month@
UNION ALL
SELECT 'second_highest_age', nationality, CAST(second_highest_age AS DOUBLE) FROM @second_highest_age@
