-- Records whose names carry edge white space or whose e-mail has it or upper case.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), flagged AS (
  SELECT record_id, "user".name.first AS first_name, "user".name.last AS last_name, "user".email AS email,
         list_filter([
           CASE WHEN "user".name.first <> regexp_replace("user".name.first, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') THEN 'first_name' END,
           CASE WHEN "user".name.last <> regexp_replace("user".name.last, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') THEN 'last_name' END,
           CASE WHEN "user".email <> regexp_replace("user".email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
                  OR "user".email <> lower("user".email) THEN 'email' END], lambda x: x IS NOT NULL) AS untidy
  FROM recs
)
SELECT * FROM flagged WHERE len(untidy) > 0
