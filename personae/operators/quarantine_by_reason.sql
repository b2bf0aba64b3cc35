-- Per run and failed check, the distinct records a load would reject.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), usable AS (
  SELECT first_name, last_name, body->>'$.likelyGender' AS g,
         CASE WHEN json_type(body, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body->>'$.score' AS DOUBLE) END AS s,
         CASE WHEN json_type(body, '$.probabilityCalibrated') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(body->>'$.probabilityCalibrated' AS DOUBLE) END AS p
  FROM name_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'likelyGender') AND list_contains(json_keys(body), 'score')
    AND list_contains(json_keys(body), 'probabilityCalibrated')
), answers AS (
  SELECT first_name, last_name, COUNT(*) AS n FROM (SELECT DISTINCT * FROM usable) GROUP BY ALL
), flagged AS (
  SELECT r.batch_id, [
      CASE WHEN r."user".name.first IS NULL OR r."user".name.last IS NULL OR r."user".name.title IS NULL
             OR r."user".gender IS NULL OR r."user".email IS NULL OR r."user".phone IS NULL OR r."user".cell IS NULL
             OR r."user".nat IS NULL OR r."user".dob.date IS NULL OR r."user".dob.age IS NULL
             OR r."user".location.street.number IS NULL OR r."user".location.street.name IS NULL
             OR r."user".location.city IS NULL OR r."user".location.state IS NULL
             OR r."user".location.country IS NULL OR r."user".location.postcode IS NULL
             OR r."user".location.coordinates.latitude IS NULL OR r."user".location.coordinates.longitude IS NULL
           THEN 'missing_fields' END,
      CASE WHEN r."user".dob.date IS NOT NULL AND NOT COALESCE(
                  regexp_full_match(substr(r."user".dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(substr(r."user".dob.date, 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE)
           THEN 'bad_birth_dates' END,
      CASE WHEN a.n IS NULL OR a.n <> 1 THEN 'unenriched' END,
      CASE WHEN a.n >= 2 THEN 'conflicts' END] AS reasons
  FROM recs r
  LEFT JOIN answers a ON a.first_name = r."user".name.first AND a.last_name = r."user".name.last
)
SELECT batch_id, reason, COUNT(*) AS records
FROM (SELECT batch_id, unnest(reasons) AS reason FROM flagged)
WHERE reason IS NOT NULL
GROUP BY ALL
