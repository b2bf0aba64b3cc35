-- Landed people by normalised e-mail, in their latest country, new versus published.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), keyed AS (
  SELECT lower(regexp_replace("user".email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email_key, record_id, fetched_at,
         "user".location.country AS country
  FROM recs WHERE "user".email IS NOT NULL
), latest AS (
  SELECT email_key, country FROM keyed
  QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY fetched_at DESC, record_id DESC) = 1
), published AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email_key
  FROM users_names_data WHERE email IS NOT NULL
)
SELECT l.country, COUNT(*) AS people, COUNT(p.email_key) AS already_published,
       COUNT(*) - COUNT(p.email_key) AS new_people
FROM latest l LEFT JOIN published p ON l.email_key = p.email_key
GROUP BY l.country
