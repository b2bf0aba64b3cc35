-- Stated gender mix per country.
WITH g AS (
  SELECT country, gender, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g FROM users_names_data
)
SELECT country, COUNT(*) AS people,
       COUNT(*) FILTER (WHERE g = 'female') AS female,
       COUNT(*) FILTER (WHERE g = 'male') AS male,
       COUNT(*) FILTER (WHERE gender IS NOT NULL AND g NOT IN ('female', 'male')) AS other,
       COUNT(*) FILTER (WHERE gender IS NULL) AS missing
FROM g
GROUP BY country
