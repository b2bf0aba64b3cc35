-- Distinct records whose birth timestamp text is present but not a yyyy-MM-dd date.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
)
SELECT record_id, "user".dob.date AS dob_date
FROM recs
WHERE "user".dob.date IS NOT NULL
  AND NOT COALESCE(regexp_full_match(substr("user".dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(substr("user".dob.date, 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE)
