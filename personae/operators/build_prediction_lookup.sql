-- One prediction per exact name pair whose usable answers all agree.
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
), answers AS (
  SELECT DISTINCT first_name, last_name, predicted_gender, predicted_gender_score,
         predicted_gender_probabilityCalibrated
  FROM usable
)
SELECT first_name, last_name, any_value(predicted_gender) AS predicted_gender,
       any_value(predicted_gender_score) AS predicted_gender_score,
       any_value(predicted_gender_probabilityCalibrated) AS predicted_gender_probabilityCalibrated
FROM answers
GROUP BY first_name, last_name
HAVING COUNT(*) = 1
