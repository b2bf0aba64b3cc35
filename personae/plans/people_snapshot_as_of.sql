-- The people table as merged from what had arrived by the beginning of 2025.
WITH person_records AS (
  SELECT * FROM main.person_records WHERE arrived_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), name_responses AS (
  SELECT * FROM main.name_responses WHERE requested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT * FROM @upsert_people_by_email@
