-- One row per request id from its earliest delivery.
SELECT request_id,
       arg_min(client_id, received_at) AS client_id,
       arg_min(endpoint, received_at) AS endpoint,
       arg_min(sent_at, received_at) AS sent_at,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       CAST(count(*) AS BIGINT) AS deliveries,
       arg_min(body, received_at) AS body
FROM score_requests GROUP BY request_id
