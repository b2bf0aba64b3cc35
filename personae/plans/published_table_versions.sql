-- A version for every load run that passes all checks, in order of loading.
WITH runs AS (
  SELECT batch_id, MAX(fetched_at) AS loaded_at FROM person_payloads GROUP BY batch_id
), people AS (
  SELECT y.batch_id, r.* FROM @read_person_batches@ r JOIN person_payloads y ON y.payload_id = r.payload_id
), lookup AS (
  SELECT * FROM @build_prediction_lookup@
), good AS (
  SELECT p.batch_id, COUNT(*) AS rows_saved FROM people p
  LEFT JOIN lookup l ON l.first_name = p.first_name AND l.last_name = p.last_name
  GROUP BY p.batch_id
  HAVING bool_and(l.first_name IS NOT NULL AND p.title IS NOT NULL AND p.gender IS NOT NULL AND p.email IS NOT NULL
                  AND p.phone IS NOT NULL AND p.cell IS NOT NULL AND p.nationality IS NOT NULL AND p.birth_date IS NOT NULL
                  AND p.age IS NOT NULL AND p.address IS NOT NULL AND p.city IS NOT NULL AND p.state IS NOT NULL
                  AND p.country IS NOT NULL AND p.postcode IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY r.loaded_at, r.batch_id) AS INTEGER) AS version, r.batch_id, r.loaded_at, g.rows_saved
FROM runs r JOIN good g ON g.batch_id = r.batch_id
WHERE r.batch_id NOT IN (SELECT batch_id FROM @find_bad_payloads@)
