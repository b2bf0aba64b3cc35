-- Per run of each record's first delivery: records, deliveries, and repeated deliveries.
WITH per_record AS (
  SELECT record_id, arg_min(batch_id, (arrived_at, batch_id, seq)) AS batch_id, COUNT(*) AS copies
  FROM person_records GROUP BY record_id
)
SELECT batch_id, COUNT(*) AS records, SUM(copies)::BIGINT AS deliveries,
       COUNT(*) FILTER (WHERE copies > 1) AS redelivered,
       (SUM(copies) - COUNT(*))::BIGINT AS extra_copies, MAX(copies) AS max_copies
FROM per_record GROUP BY batch_id
