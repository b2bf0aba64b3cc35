-- The newest usable answer per pair (latest requested_at, then highest response_id).
WITH usable AS (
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
)
SELECT first_name, last_name, predicted_gender, predicted_gender_score,
       predicted_gender_probabilityCalibrated, response_id, timezone('UTC', requested_at) AS requested_at
FROM usable
QUALIFY row_number() OVER (PARTITION BY first_name, last_name
                           ORDER BY requested_at DESC, response_id DESC) = 1
