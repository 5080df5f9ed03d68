-- Rejected records and distinct requests per client and failed field (or 'body').
WITH v AS {{validate_request_records}},
clients AS (SELECT request_id, arg_min(client_id, received_at) AS client_id FROM score_requests GROUP BY request_id),
reasons AS (
  SELECT c.client_id, v.request_id, unnest(v.errors) AS reason
  FROM v JOIN clients c USING (request_id) WHERE NOT v.valid
)
SELECT client_id, reason, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT request_id) AS BIGINT) AS requests
FROM reasons GROUP BY client_id, reason
