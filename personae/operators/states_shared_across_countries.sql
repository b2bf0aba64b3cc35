-- State names used in two or more countries.
SELECT state, COUNT(DISTINCT country) AS countries, COUNT(*) AS people
FROM users_names_data
WHERE state IS NOT NULL AND country IS NOT NULL
GROUP BY state
HAVING COUNT(DISTINCT country) >= 2
