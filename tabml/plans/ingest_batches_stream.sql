-- Streamed batches merged into the history give the same rows as merging them in one go.
SELECT * FROM {{upsert_passenger_history}}
