-- Most common birth month per country; ties to the earliest month, NULL month last.
WITH months AS (
  SELECT country, strftime(birth_date, '%m') AS birth_month, COUNT(*) AS num
  FROM users_names_data
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY num DESC, birth_month ASC NULLS LAST) AS rn
  FROM months
)
SELECT country, birth_month, num FROM ranked WHERE rn = 1 ORDER BY num
