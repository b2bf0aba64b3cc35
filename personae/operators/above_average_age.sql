-- People older than their country's mean age, the mean rounded half away
-- from zero to two decimals on the exact ratio before comparing.
WITH country_avg AS (
  SELECT country,
         CAST(SIGN(SUM(age)) * ((ABS(SUM(age))::HUGEINT * 200 + COUNT(age)) // (2 * COUNT(age))) AS DOUBLE) / 100 AS avg_age
  FROM users_names_data
  WHERE country IS NOT NULL AND age IS NOT NULL
  GROUP BY country
)
SELECT u.first_name, u.last_name, u.gender, u.country, u.age, a.avg_age,
       ABS(u.age - a.avg_age) AS difference
FROM users_names_data u
JOIN country_avg a ON u.country = a.country
WHERE u.age > a.avg_age
ORDER BY difference
