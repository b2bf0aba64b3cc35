-- The age at rank 2 (ranks with gaps, NULL ages last) in each nationality.
WITH ranked AS (
  SELECT nationality, age,
         rank() OVER (PARTITION BY nationality ORDER BY age DESC NULLS LAST) AS age_rank
  FROM users_names_data
)
SELECT DISTINCT nationality, age AS second_highest_age
FROM ranked WHERE age_rank = 2
ORDER BY second_highest_age DESC NULLS LAST
