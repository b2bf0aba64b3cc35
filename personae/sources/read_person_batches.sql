-- One flat row per element of each good payload's results array.
WITH good AS (
  SELECT payload_id, body FROM person_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
), elements AS (
  SELECT payload_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.results[' || p || ']') AS e
  FROM good, range(CAST(json_array_length(body, '$.results') AS BIGINT)) t(p)
)
SELECT payload_id, position,
       e->>'$.name.first' AS first_name, e->>'$.name.last' AS last_name, e->>'$.name.title' AS title,
       e->>'$.gender' AS gender, e->>'$.email' AS email, e->>'$.phone' AS phone, e->>'$.cell' AS cell,
       e->>'$.nat' AS nationality,
       CASE WHEN regexp_full_match(substr(e->>'$.dob.date', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(e->>'$.dob.date', 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
       CASE WHEN json_type(e, '$.dob.age') IN ('BIGINT', 'UBIGINT') THEN CAST(e->>'$.dob.age' AS BIGINT) END AS age,
       (e->>'$.location.street.number') || ' ' || (e->>'$.location.street.name') AS address,
       e->>'$.location.city' AS city, e->>'$.location.state' AS state, e->>'$.location.country' AS country,
       e->>'$.location.postcode' AS postcode,
       e->>'$.location.coordinates.latitude' AS latitude, e->>'$.location.coordinates.longitude' AS longitude
FROM elements
