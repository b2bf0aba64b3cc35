-- Records whose stated age differs from the whole years between birth date and UTC fetch date.
WITH recs AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), dated AS (
  SELECT record_id, fetched_at, "user".dob.age AS stated_age,
         CASE WHEN regexp_full_match(substr("user".dob.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr("user".dob.date, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
         CAST(timezone('UTC', fetched_at) AS DATE) AS d
  FROM recs
), aged AS (
  SELECT *, CAST(year(d) - year(birth_date)
                 - CASE WHEN month(d) < month(birth_date)
                          OR (month(d) = month(birth_date) AND day(d) < day(birth_date)) THEN 1 ELSE 0 END
            AS BIGINT) AS implied_age
  FROM dated WHERE stated_age IS NOT NULL AND birth_date IS NOT NULL
)
SELECT record_id, birth_date, timezone('UTC', fetched_at) AS fetched_at, stated_age, implied_age FROM aged WHERE stated_age <> implied_age
