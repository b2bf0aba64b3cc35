-- The people table after merging the newest landed version of each person by normalised e-mail.
WITH firsts AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), flat AS (
  SELECT record_id, fetched_at,
         "user".name.first AS first_name, "user".name.last AS last_name, "user".name.title AS title,
         "user".gender AS gender,
         lower(regexp_replace("user".email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email,
         "user".phone AS phone, "user".cell AS cell, "user".nat AS nationality,
         CASE WHEN regexp_full_match(substr("user".dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr("user".dob.date, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
         "user".dob.age AS age,
         "user".location.street.number || ' ' || "user".location.street.name AS address,
         "user".location.city AS city, "user".location.state AS state, "user".location.country AS country,
         "user".location.postcode AS postcode,
         "user".location.coordinates.latitude AS latitude, "user".location.coordinates.longitude AS longitude
  FROM firsts WHERE "user".email IS NOT NULL
), newest AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY fetched_at DESC, record_id DESC) = 1
), usable AS (
  SELECT first_name, last_name, body->>'$.likelyGender' AS predicted_gender,
         CASE WHEN json_type(body, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(body->>'$.score' AS DOUBLE) END AS predicted_gender_score,
         CASE WHEN json_type(body, '$.probabilityCalibrated') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(body->>'$.probabilityCalibrated' AS DOUBLE) END AS predicted_gender_probabilityCalibrated
  FROM name_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'likelyGender') AND list_contains(json_keys(body), 'score')
    AND list_contains(json_keys(body), 'probabilityCalibrated')
), lookup AS (
  SELECT first_name, last_name, any_value(predicted_gender) AS predicted_gender,
         any_value(predicted_gender_score) AS predicted_gender_score,
         any_value(predicted_gender_probabilityCalibrated) AS predicted_gender_probabilityCalibrated
  FROM (SELECT DISTINCT * FROM usable) GROUP BY first_name, last_name HAVING COUNT(*) = 1
), source AS (
  SELECT n.first_name, n.last_name, n.title, n.gender, n.email, n.phone, n.cell, n.nationality, n.birth_date,
         n.age, n.address, n.city, n.state, n.country, n.postcode, n.latitude, n.longitude,
         l.predicted_gender, l.predicted_gender_score, l.predicted_gender_probabilityCalibrated
  FROM newest n LEFT JOIN lookup l ON l.first_name = n.first_name AND l.last_name = n.last_name
)
SELECT u.* FROM users_names_data u
WHERE u.email IS NULL
   OR NOT EXISTS (SELECT 1 FROM source s
                  WHERE s.email = lower(regexp_replace(u.email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')))
UNION ALL
SELECT * FROM source
