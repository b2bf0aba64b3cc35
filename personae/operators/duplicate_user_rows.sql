-- Groups of two or more rows equal in all twenty columns.
SELECT first_name, last_name, email, country, birth_date, copies
FROM (
  SELECT *, COUNT(*) AS copies FROM users_names_data GROUP BY ALL
)
WHERE copies >= 2
