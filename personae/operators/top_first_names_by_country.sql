-- The five most frequent first names per country, ties by name.
WITH counts AS (
  SELECT country, first_name, COUNT(*) AS people
  FROM users_names_data
  WHERE country IS NOT NULL AND first_name IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY people DESC, first_name ASC) AS position
  FROM counts
)
SELECT country, first_name, people, position FROM ranked WHERE position <= 5
