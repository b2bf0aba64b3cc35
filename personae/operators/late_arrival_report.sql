-- Per UTC day of fetch: records, and those landing over an hour or a day late.
WITH firsts AS (
  SELECT record_id, arg_min(fetched_at, (arrived_at, batch_id, seq)) AS fetched_at, min(arrived_at) AS arrived_at
  FROM person_records GROUP BY record_id
), lags AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         epoch_us(arrived_at) - epoch_us(fetched_at) AS lag
  FROM firsts
)
SELECT day, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE lag > 3600000000) AS over_hour,
       COUNT(*) FILTER (WHERE lag > 86400000000) AS over_day,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY day
