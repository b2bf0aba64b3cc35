-- One-row summary of an all-or-nothing load of every saved person payload.
WITH bad AS (
  SELECT COUNT(*) AS bad_payloads FROM person_payloads
  WHERE status IS NULL OR status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
     OR COALESCE(json_type(body, '$.results'), 'NULL') <> 'ARRAY'
), good AS (
  SELECT body FROM person_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
), elements AS (
  SELECT json_extract(body, '$.results[' || p || ']') AS e
  FROM good, range(CAST(json_array_length(body, '$.results') AS BIGINT)) t(p)
), recs AS (
  SELECT e->>'$.name.first' AS first_name, e->>'$.name.last' AS last_name,
         (e->>'$.name.first' IS NULL OR e->>'$.name.last' IS NULL OR e->>'$.name.title' IS NULL
          OR e->>'$.gender' IS NULL OR e->>'$.email' IS NULL OR e->>'$.phone' IS NULL OR e->>'$.cell' IS NULL
          OR e->>'$.nat' IS NULL OR e->>'$.dob.date' IS NULL
          OR NOT COALESCE(json_type(e, '$.dob.age') IN ('BIGINT', 'UBIGINT'), FALSE)
          OR e->>'$.location.street.number' IS NULL OR e->>'$.location.street.name' IS NULL
          OR e->>'$.location.city' IS NULL OR e->>'$.location.state' IS NULL
          OR e->>'$.location.country' IS NULL OR e->>'$.location.postcode' IS NULL
          OR e->>'$.location.coordinates.latitude' IS NULL OR e->>'$.location.coordinates.longitude' IS NULL) AS missing,
         (e->>'$.dob.date' IS NOT NULL AND NOT COALESCE(regexp_full_match(substr(e->>'$.dob.date', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(e->>'$.dob.date', 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE)) AS bad_date
  FROM elements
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
), counts AS (
  SELECT COUNT(*) AS fetched,
         COUNT(*) FILTER (WHERE a.n = 1) AS enriched,
         COUNT(*) FILTER (WHERE missing) AS missing,
         COUNT(*) FILTER (WHERE bad_date) AS bad_dates,
         COUNT(*) FILTER (WHERE a.n IS NULL OR a.n <> 1) AS unenriched,
         COUNT(DISTINCT {'f': r.first_name, 'l': r.last_name}) FILTER (WHERE a.n >= 2) AS conflicting_pairs
  FROM recs r
  LEFT JOIN answers a ON a.first_name = r.first_name AND a.last_name = r.last_name
), decided AS (
  SELECT *, CASE WHEN bad_payloads > 0 OR missing > 0 OR bad_dates > 0 OR unenriched > 0 OR conflicting_pairs > 0
                 THEN 'failed' WHEN fetched = 0 THEN 'empty' ELSE 'published' END AS outcome
  FROM counts, bad
)
SELECT outcome, fetched AS records_fetched, enriched AS records_enriched,
       CASE WHEN outcome = 'published' THEN fetched ELSE 0 END::BIGINT AS rows_saved,
       CASE WHEN outcome = 'published' THEN 20 ELSE 0 END::BIGINT AS columns_saved,
       bad_payloads, missing AS records_missing_fields, bad_dates AS bad_birth_dates,
       conflicting_pairs, unenriched AS unenriched_records
FROM decided
