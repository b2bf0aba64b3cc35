-- JSON types carried at each required person path by the elements of good payloads.
WITH good AS (
  SELECT body FROM person_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
), elements AS (
  SELECT json_extract(body, '$.results[' || p || ']') AS e
  FROM good, range(CAST(json_array_length(body, '$.results') AS BIGINT)) t(p)
), paths(path, i) AS (VALUES
    ('name.first', 0),
    ('name.last', 1),
    ('name.title', 2),
    ('gender', 3),
    ('email', 4),
    ('phone', 5),
    ('cell', 6),
    ('nat', 7),
    ('dob.date', 8),
    ('dob.age', 9),
    ('location.street.number', 10),
    ('location.street.name', 11),
    ('location.city', 12),
    ('location.state', 13),
    ('location.country', 14),
    ('location.postcode', 15),
    ('location.coordinates.latitude', 16),
    ('location.coordinates.longitude', 17)
), typed AS (
  SELECT path, json_type(e, '$.' || path) AS t FROM elements, paths
)
SELECT path,
       CASE WHEN t IS NULL THEN 'missing' WHEN t = 'NULL' THEN 'null' WHEN t = 'VARCHAR' THEN 'string'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array'
            ELSE 'number' END AS json_type,
       COUNT(*) AS elements
FROM typed GROUP BY ALL
