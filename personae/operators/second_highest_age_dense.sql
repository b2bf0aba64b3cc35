-- The second-largest distinct age (NULL below every age) in each nationality.
WITH ages AS (SELECT DISTINCT nationality, age FROM users_names_data),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY age DESC NULLS LAST) AS rn FROM ages
)
SELECT nationality, age AS second_highest_age FROM ranked WHERE rn = 2
ORDER BY second_highest_age DESC NULLS LAST
