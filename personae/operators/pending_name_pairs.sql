-- Name pairs (both parts present) without a lookup row, with how many records carry them.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), usable AS (
  SELECT response_id, first_name, last_name, requested_at,
         body->>'$.likelyGender' AS predicted_gender,
         CASE WHEN json_type(body, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(body->>'$.score' AS DOUBLE) END AS predicted_gender_score,
         CASE WHEN json_type(body, '$.probabilityCalibrated') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(body->>'$.probabilityCalibrated' AS DOUBLE) END AS predicted_gender_probabilityCalibrated
  FROM name_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'likelyGender') AND list_contains(json_keys(body), 'score')
    AND list_contains(json_keys(body), 'probabilityCalibrated')
), answers AS (
  SELECT first_name, last_name, COUNT(*) AS n,
         any_value(predicted_gender) AS predicted_gender, any_value(predicted_gender_score) AS predicted_gender_score,
         any_value(predicted_gender_probabilityCalibrated) AS predicted_gender_probabilityCalibrated
  FROM (SELECT DISTINCT first_name, last_name, predicted_gender, predicted_gender_score,
               predicted_gender_probabilityCalibrated FROM usable)
  GROUP BY first_name, last_name
), lookup AS (SELECT * FROM answers WHERE n = 1), conflicts AS (SELECT * FROM answers WHERE n >= 2), good AS (
  SELECT payload_id, body FROM person_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
), payload_pairs AS (
  SELECT json_extract(body, '$.results[' || p || ']')->>'$.name.first' AS first_name,
         json_extract(body, '$.results[' || p || ']')->>'$.name.last' AS last_name
  FROM good, range(CAST(json_array_length(body, '$.results') AS BIGINT)) t(p)
), pairs AS (
  SELECT "user".name.first AS first_name, "user".name.last AS last_name FROM recs
  UNION ALL SELECT first_name, last_name FROM payload_pairs
), counted AS (
  SELECT first_name, last_name, COUNT(*) AS records FROM pairs
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL
)
SELECT p.first_name, p.last_name, p.records, c.first_name IS NOT NULL AS conflicted
FROM counted p
LEFT JOIN lookup l ON l.first_name = p.first_name AND l.last_name = p.last_name
LEFT JOIN conflicts c ON c.first_name = p.first_name AND c.last_name = p.last_name
WHERE l.first_name IS NULL
