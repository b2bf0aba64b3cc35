-- Per normalised e-mail: the newest record and how many records carried it.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), keyed AS (
  SELECT record_id, fetched_at, lower(regexp_replace("user".email, '^\s+|\s+$', '', 'g')) AS email
  FROM recs WHERE "user".email IS NOT NULL
)
SELECT email, arg_max(record_id, (fetched_at, record_id)) AS record_id, timezone('UTC', max(fetched_at)) AS fetched_at,
       COUNT(*) AS versions_seen
FROM keyed GROUP BY email
