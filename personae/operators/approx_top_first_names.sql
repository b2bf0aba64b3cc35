-- First names carried by at least 1% of the rows with a first name, with exact counts.
WITH counts AS (
  SELECT first_name, COUNT(*) AS people FROM users_names_data
  WHERE first_name IS NOT NULL GROUP BY first_name
)
SELECT first_name, people FROM counts
WHERE people >= (SELECT SUM(people) FROM counts) * 0.01
