-- The people table with gaps filled from landed records, without duplicates and unusable rows.
WITH firsts AS (
  SELECT record_id, fetched_at, "user" AS p FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), landed AS (
  SELECT lower(regexp_replace(p.email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS mail,
         (fetched_at, record_id) AS place, p.name.first AS first_name, p.name.last AS last_name, p.name.title AS title,
         p.gender AS gender, p.nat AS nationality,
         CASE WHEN regexp_full_match(substr(p.dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(p.dob.date, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date
  FROM firsts WHERE p.email IS NOT NULL
), known AS (
  SELECT mail, max_by(first_name, place) FILTER (first_name IS NOT NULL) AS first_name,
         max_by(last_name, place) FILTER (last_name IS NOT NULL) AS last_name,
         max_by(title, place) FILTER (title IS NOT NULL) AS title,
         max_by(gender, place) FILTER (gender IS NOT NULL) AS gender,
         max_by(nationality, place) FILTER (nationality IS NOT NULL) AS nationality,
         max_by(birth_date, place) FILTER (birth_date IS NOT NULL) AS birth_date
  FROM landed GROUP BY mail
), filled AS (
  SELECT DISTINCT u.* REPLACE (
    COALESCE(u.first_name, k.first_name) AS first_name, COALESCE(u.last_name, k.last_name) AS last_name,
    COALESCE(u.title, k.title) AS title, COALESCE(u.gender, k.gender) AS gender,
    COALESCE(u.nationality, k.nationality) AS nationality, COALESCE(u.birth_date, k.birth_date) AS birth_date)
  FROM users_names_data u
  LEFT JOIN known k ON k.mail = lower(regexp_replace(u.email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
)
SELECT * FROM filled f
WHERE NOT EXISTS (SELECT 1 FROM @invalid_contacts@ b
                  WHERE b.email IS NOT DISTINCT FROM f.email AND b.phone IS NOT DISTINCT FROM f.phone AND b.cell IS NOT DISTINCT FROM f.cell)
  AND NOT EXISTS (SELECT 1 FROM @coordinates_out_of_range@ b
                  WHERE b.latitude IS NOT DISTINCT FROM f.latitude AND b.longitude IS NOT DISTINCT FROM f.longitude)
