-- Per run in the landed records: appended when no record fails a check, else rejected with the failed checks.
WITH firsts AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), recs AS (
  SELECT batch_id, u.name.first AS first_name, u.name.last AS last_name,
         (u.name.first IS NULL OR u.name.last IS NULL OR u.name.title IS NULL OR u.gender IS NULL
          OR u.email IS NULL OR u.phone IS NULL OR u.cell IS NULL OR u.nat IS NULL OR u.dob.date IS NULL
          OR u.dob.age IS NULL OR u.location.street.number IS NULL OR u.location.street.name IS NULL
          OR u.location.city IS NULL OR u.location.state IS NULL OR u.location.country IS NULL
          OR u.location.postcode IS NULL OR u.location.coordinates.latitude IS NULL
          OR u.location.coordinates.longitude IS NULL) AS missing,
         (u.dob.date IS NOT NULL AND NOT COALESCE(regexp_full_match(substr(u.dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(u.dob.date, 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE)) AS bad_date
  FROM (SELECT batch_id, "user" AS u FROM firsts)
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
), per_batch AS (
  SELECT r.batch_id, COUNT(*) AS records,
         bool_or(missing) AS m, bool_or(bad_date) AS b,
         bool_or(a.n IS NULL OR a.n <> 1) AS u, bool_or(COALESCE(a.n >= 2, FALSE)) AS c
  FROM recs r LEFT JOIN answers a ON a.first_name = r.first_name AND a.last_name = r.last_name
  GROUP BY r.batch_id
), reasons AS (
  SELECT batch_id, records,
         list_filter([CASE WHEN m THEN 'missing_fields' END, CASE WHEN b THEN 'bad_birth_dates' END,
                      CASE WHEN u THEN 'unenriched' END, CASE WHEN c THEN 'conflicts' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM per_batch
)
SELECT batch_id, CASE WHEN len(reasons) = 0 THEN 'appended' ELSE 'rejected' END AS outcome,
       CASE WHEN len(reasons) = 0 THEN records ELSE 0 END::BIGINT AS rows_appended,
       CAST(reasons AS VARCHAR[]) AS reasons
FROM reasons
