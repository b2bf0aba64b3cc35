-- Payloads that would stop a load, with the first matching reason.
SELECT payload_id, batch_id, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unreadable'
            WHEN COALESCE(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'no_results' END AS reason
FROM person_payloads
WHERE status IS NULL OR status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR json_type(body) <> 'OBJECT' OR COALESCE(json_type(body, '$.results'), 'NULL') <> 'ARRAY'
