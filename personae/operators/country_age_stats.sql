-- Age profile per country (NULL country a group).
SELECT country, COUNT(*) AS people, COUNT(age) AS aged, AVG(age) AS avg_age,
       MIN(age) AS min_age, MAX(age) AS max_age
FROM users_names_data
GROUP BY country
