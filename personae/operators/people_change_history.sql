-- Versions of each person's address and numbers, keyed by normalised e-mail.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), flat AS (
  SELECT lower(regexp_replace("user".email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, record_id, fetched_at,
         "user".location.street.number || ' ' || "user".location.street.name AS address,
         "user".location.city AS city, "user".location.state AS state, "user".location.country AS country,
         "user".location.postcode AS postcode, "user".phone AS phone, "user".cell AS cell
  FROM recs WHERE "user".email IS NOT NULL
), marked AS (
  SELECT *, (lag(struct_pack(address, city, state, country, postcode, phone, cell))
               OVER (PARTITION BY email ORDER BY fetched_at, record_id))
            IS DISTINCT FROM struct_pack(address, city, state, country, postcode, phone, cell) AS is_start
  FROM flat
), starts AS (
  SELECT *, CAST(SUM(CAST(is_start AS INTEGER)) OVER (PARTITION BY email ORDER BY fetched_at, record_id
                                                      ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM marked
)
SELECT email, version, timezone('UTC', fetched_at) AS valid_from,
       timezone('UTC', lead(fetched_at) OVER (PARTITION BY email ORDER BY version)) AS valid_to,
       record_id, address, city, state, country, postcode, phone, cell
FROM starts WHERE is_start
