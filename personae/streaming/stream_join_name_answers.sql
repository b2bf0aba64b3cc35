-- Every record with the earliest usable answer for its exact name pair.
WITH recs AS (
  SELECT record_id, arrived_at, "user".name.first AS first_name, "user".name.last AS last_name FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), answers AS (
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
  QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY requested_at, response_id) = 1
)
SELECT record_id, first_name, last_name, arrived_at, requested_at AS answered_at,
       greatest(arrived_at, requested_at) AS ready_at,
       predicted_gender, predicted_gender_score, predicted_gender_probabilityCalibrated
FROM recs JOIN answers USING (first_name, last_name)
