-- The first limit distinct records of each run (by seq, then record_id).
WITH recs AS (
  SELECT record_id, batch_id, seq FROM person_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, batch_id, seq) = 1
), runs AS (
  SELECT batch_id,
         CASE WHEN requested_size IS NULL THEN 300 WHEN requested_size < 0 THEN 0
              WHEN requested_size > 300 THEN 300 ELSE requested_size END AS lim
  FROM load_batches
), ranked AS (
  SELECT r.*, runs.lim, row_number() OVER (PARTITION BY r.batch_id ORDER BY r.seq, r.record_id) AS rn
  FROM recs r JOIN runs ON r.batch_id = runs.batch_id
)
SELECT record_id, batch_id, seq FROM ranked WHERE rn <= lim
