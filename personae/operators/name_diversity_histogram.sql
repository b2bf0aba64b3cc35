-- Number of (non-NULL) states for each count of distinct first names.
WITH per_state AS (
  SELECT state, COUNT(DISTINCT first_name) AS n
  FROM users_names_data
  GROUP BY state
)
SELECT n AS num_dist_first_names, COUNT(state) AS states_num
FROM per_state
GROUP BY n
ORDER BY n
