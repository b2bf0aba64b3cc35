-- Postcode formats per country: digits as 9, ASCII letters as A.
SELECT country,
       regexp_replace(regexp_replace(postcode, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
       COUNT(*) AS people
FROM users_names_data
WHERE postcode IS NOT NULL
GROUP BY ALL
