-- Body kind and record count per distinct request.
WITH r AS (SELECT request_id, arg_min(body, received_at) AS body FROM score_requests GROUP BY request_id),
k AS (
  SELECT request_id, body,
         CASE WHEN NOT json_valid(trim(body)) THEN 'invalid'
              WHEN json_type(trim(body)) = 'OBJECT' THEN 'object'
              WHEN json_type(trim(body)) = 'ARRAY' THEN 'array'
              ELSE 'invalid' END AS body_kind
  FROM r
)
SELECT request_id, body_kind,
       CAST(CASE body_kind WHEN 'object' THEN 1 WHEN 'array' THEN json_array_length(trim(body)) END AS INTEGER) AS n_records
FROM k
