-- Distinct records lacking any of the 18 required person paths, in order.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), flagged AS (
  SELECT record_id, list_filter([
    CASE WHEN "user".name.first IS NULL THEN 'name.first' END,
    CASE WHEN "user".name.last IS NULL THEN 'name.last' END,
    CASE WHEN "user".name.title IS NULL THEN 'name.title' END,
    CASE WHEN "user".gender IS NULL THEN 'gender' END,
    CASE WHEN "user".email IS NULL THEN 'email' END,
    CASE WHEN "user".phone IS NULL THEN 'phone' END,
    CASE WHEN "user".cell IS NULL THEN 'cell' END,
    CASE WHEN "user".nat IS NULL THEN 'nat' END,
    CASE WHEN "user".dob.date IS NULL THEN 'dob.date' END,
    CASE WHEN "user".dob.age IS NULL THEN 'dob.age' END,
    CASE WHEN "user".location.street.number IS NULL THEN 'location.street.number' END,
    CASE WHEN "user".location.street.name IS NULL THEN 'location.street.name' END,
    CASE WHEN "user".location.city IS NULL THEN 'location.city' END,
    CASE WHEN "user".location.state IS NULL THEN 'location.state' END,
    CASE WHEN "user".location.country IS NULL THEN 'location.country' END,
    CASE WHEN "user".location.postcode IS NULL THEN 'location.postcode' END,
    CASE WHEN "user".location.coordinates.latitude IS NULL THEN 'location.coordinates.latitude' END,
    CASE WHEN "user".location.coordinates.longitude IS NULL THEN 'location.coordinates.longitude' END
  ], lambda x: x IS NOT NULL) AS missing
  FROM recs
)
SELECT record_id, missing FROM flagged WHERE len(missing) > 0
