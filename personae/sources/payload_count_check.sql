-- Good payloads whose number of records differs from the number requested.
SELECT payload_id, batch_id, requested, CAST(json_array_length(body, '$.results') AS BIGINT) AS delivered
FROM person_payloads
WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.results') = 'ARRAY'
  AND json_array_length(body, '$.results') <> requested
