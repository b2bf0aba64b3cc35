-- Rows with a missing or malformed e-mail, or no digit in both phone and cell.
WITH flagged AS (
  SELECT first_name, last_name, email, phone, cell,
         COALESCE(NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), TRUE) AS bad_email,
         NOT COALESCE(regexp_matches(phone, '[0-9]'), FALSE)
           AND NOT COALESCE(regexp_matches(cell, '[0-9]'), FALSE) AS no_number
  FROM users_names_data
)
SELECT * FROM flagged WHERE bad_email OR no_number
