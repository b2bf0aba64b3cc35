-- The twenty most common last names and the countries each appears in.
WITH counts AS (
  SELECT last_name, COUNT(*) AS people, COUNT(DISTINCT country) AS countries
  FROM users_names_data
  WHERE last_name IS NOT NULL
  GROUP BY last_name
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY people DESC, last_name ASC) AS position FROM counts
)
SELECT last_name, people, countries, position FROM ranked WHERE position <= 20 ORDER BY position
