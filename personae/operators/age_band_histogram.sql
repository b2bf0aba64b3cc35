-- People per ten-year age band per country.
SELECT country, CAST(floor(age / 10) * 10 AS BIGINT) AS band, COUNT(*) AS people
FROM users_names_data
WHERE age IS NOT NULL
GROUP BY ALL
