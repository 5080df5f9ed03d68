-- Labelled, unlabelled and positive rows per batch with its load window.
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(Survived) AS BIGINT) AS labelled,
       CAST(count(*) - count(Survived) AS BIGINT) AS unlabelled,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS positives,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM passenger_batches GROUP BY batch_id
