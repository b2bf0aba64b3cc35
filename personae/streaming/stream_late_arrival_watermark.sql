-- Records per UTC hour of fetching and country, each once, by its first delivery.
WITH firsts AS (
  SELECT fetched_at, "user".location.country AS country FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
)
SELECT date_trunc('hour', fetched_at) AS window_start, date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
       country, COUNT(*) AS records
FROM firsts GROUP BY ALL
