-- Passengers with deliveries of both labels; at equal last moments the last label is unknown.
WITH labelled AS (
  SELECT PassengerId, Survived, TIMESTAMP '0001-01-01' AS moment, CAST(NULL AS TIMESTAMP) AS loaded_at FROM passenger_train
  UNION ALL
  SELECT PassengerId, Survived, CAST(loaded_at AS TIMESTAMP), CAST(loaded_at AS TIMESTAMP) FROM passenger_batches WHERE Survived IS NOT NULL
), latest AS (
  SELECT *, max(moment) OVER (PARTITION BY PassengerId) AS last_moment FROM labelled
)
SELECT PassengerId,
       count(*) FILTER (Survived = 0) AS negative_rows,
       count(*) FILTER (Survived = 1) AS positive_rows,
       CASE WHEN count(DISTINCT Survived) FILTER (moment = last_moment) = 1
            THEN min(Survived) FILTER (moment = last_moment) END AS last_label,
       max(loaded_at) AS last_labelled_at
FROM latest GROUP BY PassengerId
HAVING count(DISTINCT Survived) = 2
