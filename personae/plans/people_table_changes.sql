-- Rows that merging adds to the people table or takes out of it, with the number of copies.
WITH both_tables AS (
  SELECT *, 1 AS difference FROM @upsert_people_by_email@
  UNION ALL
  SELECT *, -1 FROM users_names_data
)
SELECT CASE WHEN SUM(difference) > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(ABS(SUM(difference)) AS BIGINT) AS copies, * EXCLUDE (difference)
FROM both_tables GROUP BY ALL HAVING SUM(difference) <> 0
