-- One flat row per distinct record_id, person columns by the allow-list.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
)
SELECT record_id,
       "user".name.first AS first_name, "user".name.last AS last_name, "user".name.title AS title,
       "user".gender AS gender, "user".email AS email, "user".phone AS phone, "user".cell AS cell,
       "user".nat AS nationality,
       CASE WHEN regexp_full_match(substr("user".dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr("user".dob.date, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
       "user".dob.age AS age,
       "user".location.street.number || ' ' || "user".location.street.name AS address,
       "user".location.city AS city, "user".location.state AS state, "user".location.country AS country,
       "user".location.postcode AS postcode,
       "user".location.coordinates.latitude AS latitude, "user".location.coordinates.longitude AS longitude
FROM recs
