-- Stated versus predicted labels, lower-cased, per country.
SELECT country, lower(gender) AS stated, lower(predicted_gender) AS predicted, COUNT(*) AS people
FROM users_names_data
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
GROUP BY ALL
