-- Every distinct record with the prediction of its exact name pair.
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
), lookup AS (SELECT * FROM answers WHERE n = 1), conflicts AS (SELECT * FROM answers WHERE n >= 2)
SELECT r.record_id, r."user".name.first AS first_name, r."user".name.last AS last_name,
       l.predicted_gender, l.predicted_gender_score, l.predicted_gender_probabilityCalibrated
FROM recs r
LEFT JOIN lookup l ON l.first_name = r."user".name.first AND l.last_name = r."user".name.last
