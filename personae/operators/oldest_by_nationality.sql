-- Everyone sharing the highest age of their nationality (NULL nationality a group).
WITH top AS (SELECT nationality, max(age) AS top_age FROM users_names_data GROUP BY nationality)
SELECT u.nationality, u.first_name, u.last_name, u.country, u.age
FROM users_names_data u
JOIN top t ON u.nationality IS NOT DISTINCT FROM t.nationality AND u.age = t.top_age
