-- Rows, NULLs and distinct non-NULL values of every column.
SELECT column_name, rows, nulls, distinct_values FROM (
  SELECT 1 AS i, 'first_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(first_name) AS nulls, COUNT(DISTINCT first_name) AS distinct_values FROM users_names_data
  UNION ALL SELECT 2, 'last_name', COUNT(*), COUNT(*) - COUNT(last_name), COUNT(DISTINCT last_name) FROM users_names_data
  UNION ALL SELECT 3, 'title', COUNT(*), COUNT(*) - COUNT(title), COUNT(DISTINCT title) FROM users_names_data
  UNION ALL SELECT 4, 'gender', COUNT(*), COUNT(*) - COUNT(gender), COUNT(DISTINCT gender) FROM users_names_data
  UNION ALL SELECT 5, 'email', COUNT(*), COUNT(*) - COUNT(email), COUNT(DISTINCT email) FROM users_names_data
  UNION ALL SELECT 6, 'phone', COUNT(*), COUNT(*) - COUNT(phone), COUNT(DISTINCT phone) FROM users_names_data
  UNION ALL SELECT 7, 'cell', COUNT(*), COUNT(*) - COUNT(cell), COUNT(DISTINCT cell) FROM users_names_data
  UNION ALL SELECT 8, 'nationality', COUNT(*), COUNT(*) - COUNT(nationality), COUNT(DISTINCT nationality) FROM users_names_data
  UNION ALL SELECT 9, 'birth_date', COUNT(*), COUNT(*) - COUNT(birth_date), COUNT(DISTINCT birth_date) FROM users_names_data
  UNION ALL SELECT 10, 'age', COUNT(*), COUNT(*) - COUNT(age), COUNT(DISTINCT age) FROM users_names_data
  UNION ALL SELECT 11, 'address', COUNT(*), COUNT(*) - COUNT(address), COUNT(DISTINCT address) FROM users_names_data
  UNION ALL SELECT 12, 'city', COUNT(*), COUNT(*) - COUNT(city), COUNT(DISTINCT city) FROM users_names_data
  UNION ALL SELECT 13, 'state', COUNT(*), COUNT(*) - COUNT(state), COUNT(DISTINCT state) FROM users_names_data
  UNION ALL SELECT 14, 'country', COUNT(*), COUNT(*) - COUNT(country), COUNT(DISTINCT country) FROM users_names_data
  UNION ALL SELECT 15, 'postcode', COUNT(*), COUNT(*) - COUNT(postcode), COUNT(DISTINCT postcode) FROM users_names_data
  UNION ALL SELECT 16, 'latitude', COUNT(*), COUNT(*) - COUNT(latitude), COUNT(DISTINCT latitude) FROM users_names_data
  UNION ALL SELECT 17, 'longitude', COUNT(*), COUNT(*) - COUNT(longitude), COUNT(DISTINCT longitude) FROM users_names_data
  UNION ALL SELECT 18, 'predicted_gender', COUNT(*), COUNT(*) - COUNT(predicted_gender), COUNT(DISTINCT predicted_gender) FROM users_names_data
  UNION ALL SELECT 19, 'predicted_gender_score', COUNT(*), COUNT(*) - COUNT(predicted_gender_score), COUNT(DISTINCT predicted_gender_score) FROM users_names_data
  UNION ALL SELECT 20, 'predicted_gender_probabilityCalibrated', COUNT(*), COUNT(*) - COUNT(predicted_gender_probabilityCalibrated), COUNT(DISTINCT predicted_gender_probabilityCalibrated) FROM users_names_data
)
ORDER BY i
