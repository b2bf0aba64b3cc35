-- Distinct first names and people per exact (country, state) pair.
SELECT country, state, COUNT(*) AS people, COUNT(DISTINCT first_name) AS distinct_first_names,
       COUNT(DISTINCT first_name) / COUNT(*) AS diversity
FROM users_names_data
WHERE country IS NOT NULL AND state IS NOT NULL
GROUP BY country, state
