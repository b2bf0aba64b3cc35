-- Rows whose latitude or longitude text is not a decimal number in range.
WITH t AS (
  SELECT first_name, last_name, country, latitude, longitude,
         regexp_replace(latitude, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS lat,
         regexp_replace(longitude, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS lon
  FROM users_names_data
), flagged AS (
  SELECT first_name, last_name, country, latitude, longitude,
         NOT COALESCE(regexp_full_match(lat, '[+-]?[0-9]+(\.[0-9]+)?')
                      AND TRY_CAST(lat AS DECIMAL(38, 18)) BETWEEN -90 AND 90, FALSE) AS bad_latitude,
         NOT COALESCE(regexp_full_match(lon, '[+-]?[0-9]+(\.[0-9]+)?')
                      AND TRY_CAST(lon AS DECIMAL(38, 18)) BETWEEN -180 AND 180, FALSE) AS bad_longitude
  FROM t
)
SELECT * FROM flagged WHERE bad_latitude OR bad_longitude
